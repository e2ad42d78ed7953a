import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rolebook.schemas import SCHEMAS, SOURCE_TABLES, SchemaError
from rolebook.sources.files import FolderSource
from rolebook.sources.snapshot import open_snapshot, stage_snapshot
from tests.awkward import generate_edge_case_tables
from tests.support import NOON, to_multiset, make_df, make_party, values


def test_schema_error_reports_column_type_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"address_id": ["1"], "address_1": ["x"]}),
        tmp_path / "t_address.parquet",
    )
    with pytest.raises(SchemaError, match="address_id is string, not bigint"):
        FolderSource(spark, str(tmp_path)).table("t_address")


def test_ignores_column_case_order_and_extra_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"ADDRESS_1": ["x"], "ZIP": [5], "Address_Id": [1]}),
        tmp_path / "t_address.parquet",
    )
    assert FolderSource(spark, str(tmp_path)).table("t_address").first().asDict() == {
        "address_id": 1,
        "address_1": "x",
    }


def test_reads_orc_extracts(spark, tmp_path):
    holders_df = make_df(
        spark, "t_policy_holder", [make_party(4, name="Ana", update_time=NOON)]
    )
    holders_df.write.orc(str(tmp_path / "t_policy_holder.orc"))
    assert (
        FolderSource(spark, str(tmp_path), "orc").table("t_policy_holder").collect()
        == holders_df.collect()
    )


def test_snapshot_preserves_schema_and_rows(spark, source, tmp_path):
    original = source(**generate_edge_case_tables(seed=2))
    stage_snapshot(original, str(tmp_path))
    snapshot = open_snapshot(spark, str(tmp_path))
    for name in SOURCE_TABLES:
        assert snapshot.table(name).schema == SCHEMAS[name]
        assert to_multiset(snapshot.table(name).collect()) == to_multiset(
            original.table(name).collect()
        )


def test_only_complete_snapshot_replaces_previous_snapshot(
    spark, source, extracts, tmp_path
):
    with pytest.raises(FileNotFoundError):
        open_snapshot(spark, str(tmp_path))
    for list_id in (1, 2):
        stage_snapshot(source(t_policy_holder=[make_party(list_id)]), str(tmp_path))

    folder = extracts(t_policy_holder=[make_party(3)])
    corrupt_source = FolderSource(spark, folder)
    corrupt_source.table("t_address")
    # Corrupt the file after schema validation so that the failure occurs during the copy.
    with open(f"{folder}/t_address.parquet", "r+b") as file:
        file.write(b"\0" * 100_000)
    with pytest.raises(Exception, match="t_address"):
        stage_snapshot(corrupt_source, str(tmp_path))
    assert values(
        open_snapshot(spark, str(tmp_path)).table("t_policy_holder"), "list_id"
    ) == [2]
