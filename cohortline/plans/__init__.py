"""Study pipelines composed from the operators: lazy query plans, persisted stages and maintenance jobs."""
