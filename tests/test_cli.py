import pyarrow.parquet as pq
import pytest

from rolebook import cli
from rolebook.plans.scratch import allocate_scratch_table
from tests.support import (
    EFFECTIVE_CHANGE,
    IN_FORCE_POLICY,
    make_arrow_table,
    event,
    logged,
    make_party,
    values,
)


@pytest.fixture
def table(spark):
    return allocate_scratch_table(spark, "contacts")


@pytest.fixture
def rolebook(spark, extracts, table, tmp_path):
    """Return a function that runs a CLI command with shared options from a file and returns its exit code."""
    source_dir = extracts(
        t_policy_holder=[
            make_party(1, email="A@x.example"),
            make_party(2, name="n" * 301),
        ],
        t_policy_holder_log=[logged(1, scn=11, email="b@x.example")],
        lookup_requests=[
            {"request_id": 1, "column_name": "email", "search_text": "B@x"}
        ],
        **IN_FORCE_POLICY,
        **EFFECTIVE_CHANGE,
    )
    args_file = tmp_path / "settings"
    args_file.write_text(
        f"--source={source_dir}\n--target={table.name}\n--target-location={table.location}\n"
    )
    return lambda command: cli.execute(
        spark, cli.parse_args([f"@{args_file}", *command.split()])
    )


def test_table_lifecycle_end_to_end(spark, rolebook, table, capsys):
    steps = [
        ("create-table", 0),
        ("create-table", 1),
        ("load T_POLICY_HOLDER", 0),
        ("top-up", 0),
        ("add-primary-key", 1),
        ("dedupe", 0),
        ("add-primary-key", 0),
        ("create-index Email", 0),
    ]
    assert [(command, rolebook(command)) for command, _ in steps] == steps
    capsys.readouterr()
    assert rolebook("find update_time 2024-06-01 --to 2024-06-30") == 0
    assert "b@x.example" in capsys.readouterr().out
    assert rolebook("truncate-table") == 0 and spark.table(table.name).isEmpty()
    assert [rolebook("drop-table") for _ in range(2)] == [0, 1]


def test_search_succeeds_only_while_indexes_exist(spark, rolebook, tmp_path):
    assert rolebook("create-table") == rolebook("rebuild") == 0
    for name, command, expected in [
        ("exact", "search", [0]),
        ("begun", "search --prefixes", [1]),
    ]:
        assert rolebook(f"--output {tmp_path}/{name} {command}") == 0
        assert (
            values(spark.read.parquet(f"{tmp_path}/{name}"), "contact_rows") == expected
        )
    assert [rolebook(command) for command in ("drop-index email", "search")] == [0, 1]


def test_limits_load_time_and_output_are_configurable(spark, rolebook, table, tmp_path):
    assert (
        rolebook(
            f"--limit name=400 --load-time 2030-01-02 --output {tmp_path}/report build --waves 2"
        )
        == 0
    )
    assert values(
        spark.table(table.name).filter("year(insert_timestamp) = 2030"), "list_id"
    ) == [1, 1, 2]
    assert sum(values(spark.read.parquet(f"{tmp_path}/report"), "rows_written")) == 3


def test_runs_named_plan_against_source_and_live_table(
    spark, rolebook, table, capsys, tmp_path
):
    rolebook("build")
    capsys.readouterr()
    assert rolebook("run length_violations") == 0
    assert "301" in capsys.readouterr().out
    assert rolebook(f"--output {tmp_path}/kept run dedupe_stored_contacts") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/kept"), "list_id", "rows_dropped"
    ) == [(1, 1)]
    assert spark.table(table.name).count() == 2


@pytest.mark.parametrize(
    "line",
    ["load t_address", "create-index name", "--limit scn=5 rebuild", "run anything"],
)
def test_rejects_unknown_names_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())


def test_error_names_missing_option(spark, caplog):
    assert cli.execute(spark, cli.parse_args(["create-table"])) == 1
    assert "create-table needs --target" in caplog.text


def test_stream_resumes_from_checkpoint(spark, table, tmp_path):
    feed_dir = tmp_path / "change_feed.parquet"
    feed_dir.mkdir()
    command = f"--source {tmp_path} stream latest-records --folder {table.location} --table {table.name}"
    for event_id in (1, 2):
        pq.write_table(
            make_arrow_table("change_feed", [event(event_id, list_id=event_id)]),
            feed_dir / f"{event_id}.parquet",
        )
        assert (
            cli.execute(
                spark, cli.parse_args([*command.split(), "--state-partitions=1"])
            )
            == 0
        )
    assert values(spark.table(table.name), "list_id") == [1, 2]
