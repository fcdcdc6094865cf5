"""Source table readers and storage for study outputs."""
