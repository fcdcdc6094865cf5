"""Tests for source I/O: schema validation, CSV, versioned tables and the shared scratch directory."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cohortline import SourceTables, StudyRun
from cohortline.errors import SchemaMismatchError, StudyError
from cohortline.functions.reshape import create_small_dataframe
from cohortline.queries.study import source_tables_load
from cohortline.sources import schema_check, scratch
from cohortline.sources.csv_files import read_csv, write_csv
from cohortline.sources.loading import read_preview
from cohortline.sources.schemas import SOURCE_SCHEMAS, get_key_column
from tests.support import arrow_table, day, sorted_rows, write_parts, write_tables


def test_csv_round_trips_special_characters(spark, tmp_path):
    characters = ' ,"\\\n\r\t#\0NAé確\ufeff'
    values = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ),
    ]
    df = create_small_dataframe(
        spark, [{"a": value, "b": value} for value in values], "a string, b string"
    )
    write_csv(df, str(tmp_path / "export"))
    assert sorted_rows(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == sorted_rows(df)


def test_load_overwrites_previous_load_with_raw_rows(
    spark, empty_dir, awkward_dir, store
):
    for folder in (empty_dir, awkward_dir):
        StudyRun.over(spark, folder, store.folder).load()
    for name in SOURCE_SCHEMAS:
        source_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        preview = read_preview(store, name).toArrow()
        assert sorted_rows(store.sources[name]) == sorted_rows(source_table)
        assert (
            sorted_rows(preview, get_key_column(name))
            == sorted_rows(source_table, get_key_column(name))[:50]
        )
        assert set(sorted_rows(preview)) <= set(sorted_rows(source_table))
    with pytest.raises(StudyError, match="own copy"):
        StudyRun.over(spark, store.sources.folder, store.folder).load()


def test_load_reports_all_schema_mismatches_before_writing(spark, tmp_path, store):
    folder = write_tables(tmp_path / "delivery")
    pq.write_table(
        pa.table({"member_id": ["M1"], "death_date": ["2020-01-01"]}),
        f"{folder}/mortality.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="death_date should be date but is string.*source .* is missing",
    ):
        StudyRun.over(spark, folder, store.folder).load()
    assert not Path(store.folder).exists()


DEATHS = arrow_table("mortality", [{"death_date": day("2020-01-01"), "source": "NDI"}])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a store loaded from three mortality files: one has an extra column and one a far-future date."""
    folder = tmp_path_factory.mktemp("loaded")
    far_future_deaths = arrow_table("mortality", [{"death_date": day("9876-05-04")}])
    delivery_dir = write_tables(folder / "delivery")
    write_parts(
        folder / "delivery" / "mortality.parquet",
        DEATHS,
        DEATHS.append_column("extra", [[1]]),
        far_future_deaths,
    )
    return StudyRun.over(spark, delivery_dir, folder / "study").load().store


@pytest.mark.parametrize(
    ("faulty", "found"),
    [
        (DEATHS.drop_columns("death_date"), "missing"),
        (DEATHS.set_column(1, "death_date", [["x"]]), "string"),
    ],
)
def test_schema_mismatch_in_one_file_fails_and_preserves_previous_load(
    spark, tmp_path, loaded, faulty, found
):
    before = sorted_rows(loaded.sources["mortality"])
    folder = write_tables(tmp_path)
    write_parts(tmp_path / "mortality.parquet", DEATHS, DEATHS, faulty, DEATHS)
    with pytest.raises(
        SchemaMismatchError, match=f"mortality.death_date should be date but is {found}"
    ):
        source_tables_load(spark, folder, loaded.folder)
    assert len(before) == 3 and sorted_rows(loaded.sources["mortality"]) == before


def test_schema_check_reads_only_parquet_footers(spark, tmp_path):
    folder = write_tables(tmp_path)
    write_parts(
        tmp_path / "mortality.parquet",
        *[arrow_table("mortality", [{"source": " "}, {"source": "z"}])] * 3,
    )
    for part in (tmp_path / "mortality.parquet").iterdir():
        # Deliberately corrupt the data pages, leaving the footer intact.
        content = part.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        part.write_bytes(
            b"PAR1".ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
        )
    SourceTables(spark, folder).require_declared_schemas(["mortality"])
    schemas = {
        schema_check._read_file_schema(uri)
        for uri in SourceTables(spark, folder)["mortality"].inputFiles()
    }
    assert (
        len(schemas) == 1
        and schema_check._read_file_schema("unknown://host/part")
        == "unknown://host/part"
    )


def test_load_failing_midway_preserves_existing_tables(spark, tmp_path, loaded):
    folder = write_tables(tmp_path, provider=[{"specialty": "Oncology"}])
    with open(tmp_path / "provider.parquet", "r+b") as provider_file:
        provider_file.write(b"PAR1" + 40 * b"\xff")
    with pytest.raises(Exception, match="provider.parquet"):
        source_tables_load(spark, folder, loaded.folder)
    assert loaded.has_sources() and loaded.sources["mortality"].count() == 3


def test_failed_commit_preserves_previous_version(spark, store):
    table = store.versioned("numbers")
    first_version = table.commit(spark.range(100))
    with pytest.raises(SparkRuntimeException):
        table.commit(
            first_version.selectExpr(
                "if(id = 99, raise_error('stopped midway'), -id) AS id"
            )
        )
    assert sorted_rows(table.read()) == sorted_rows(spark.range(100))
    table.commit(table.read().filter("id < 3"))
    assert sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = scratch.materialize(
        spark.range(0, 5, numPartitions=1), "copy"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    if master == "local[2]":
        assert scratch.get_shared_folder(session).startswith("file:")
    else:
        with pytest.raises(StudyError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(session)
