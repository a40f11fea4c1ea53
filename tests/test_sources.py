"""Test the warehouse, scratch storage and CSV I/O."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from subtide.catalog import register_views
from subtide.errors import AlreadyBuiltError, SubtideError, WriteConflictError
from subtide.plans import maintenance
from subtide.plans.writes import insert_if_absent, upsert
from subtide.sources.csv_files import SUCCESS_MARKER, read_csv, write_csv
from subtide.sources.folders import (
    TableFolder,
    shallow_clone_tables,
    open_tables,
    create_sandbox,
)
from subtide.sources.key_index import KeyIndex
from subtide.sources.scratch import materialize, get_checkpoint_folder, staged
from subtide.sources.storage import StoragePath
from subtide.sources.tables import BI_USER_DAILY, FACT_DAILY_ACTIVITY, Table
from subtide.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_csv,
    assert_rows_equal,
    count_files_read,
    create_df,
    get_physical_plan,
    settings,
    write_table,
)

VISITS = Table(
    "test", "visits", "id int, day date, note string", key=("id",), dated_by="day"
)
NAMES = Table("test", "names", "id int, name string", key=("id",))
THREE_MONTH_ROWS = "1,2024-01-31,a\n2,2024-02-01,b\n3,2024-03-15,c"


def commit_rows(warehouse, table, csv_rows):
    with warehouse.change() as draft:
        draft.replace(table, create_df(warehouse.spark, table, csv_rows))
    return warehouse.current()


class TestWarehouse:
    def test_tables_are_persisted_and_relocatable(self, spark, warehouse, tmp_path):
        commit_rows(warehouse, VISITS, THREE_MONTH_ROWS)
        copied_root = shutil.copytree(warehouse.root, tmp_path / "copy")
        assert_matches_csv(
            open_tables(spark, str(copied_root)).read(VISITS), THREE_MONTH_ROWS
        )

    def test_written_rows_conform_to_table_schema(self, spark, warehouse):
        with warehouse.change() as draft:
            draft.replace(
                NAMES, create_df(spark, "extra int, name int, id string", "0,5,7")
            )
        assert_rows_equal(warehouse.read(NAMES), [(7, "5")])

    def test_create_preserves_existing_rows_and_applies_schema_to_new_tables(
        self, warehouse
    ):
        commit_rows(warehouse, NAMES, "1,a")
        with pytest.raises(SubtideError, match="no table test.visits"):
            warehouse.read(VISITS)
        warehouse.create(NAMES, VISITS)
        assert_matches_csv(warehouse.read(NAMES), "1,a")
        assert warehouse.read(VISITS).dtypes == [
            ("id", "int"),
            ("day", "date"),
            ("note", "string"),
        ]

    def test_failed_transaction_rolls_back_and_removes_its_files(
        self, spark, warehouse
    ):
        commit_rows(warehouse, NAMES, "1,old")
        files_before = set(Path(warehouse.root).rglob("*.parquet"))
        with pytest.raises(ZeroDivisionError), warehouse.change() as draft:
            draft.replace(NAMES, create_df(spark, NAMES, "1,new"))
            draft.replace(VISITS, create_df(spark, VISITS, THREE_MONTH_ROWS))
            assert_matches_csv(draft.read(NAMES), "1,new")
            assert_matches_csv(warehouse.read(NAMES), "1,old")
            raise ZeroDivisionError
        assert not warehouse.current().exists(VISITS)
        assert set(Path(warehouse.root).rglob("*.parquet")) == files_before

    def test_earlier_releases_stay_readable(self, warehouse):
        first_release = commit_rows(warehouse, NAMES, "1,old")
        commit_rows(warehouse, NAMES, "1,new")
        assert_matches_csv(warehouse.release(first_release.number).read(NAMES), "1,old")

    def test_concurrent_writers_conflict_only_on_same_table(self, spark, warehouse):
        other_writer = Warehouse(spark, warehouse.root)
        with warehouse.change() as draft:
            draft.replace(VISITS, create_df(spark, VISITS, THREE_MONTH_ROWS))
            commit_rows(other_writer, NAMES, "1,first")
        with pytest.raises(WriteConflictError), warehouse.change() as draft:
            draft.append(NAMES, create_df(spark, NAMES, "2,lost"))
            commit_rows(other_writer, NAMES, "1,second")
        assert_matches_csv(warehouse.read(NAMES), "1,second")
        assert_matches_csv(other_writer.read(VISITS), THREE_MONTH_ROWS)

    @pytest.mark.parametrize(
        ("grain", "ids"), [("day", "2\n3"), ("week", "1\n2\n3"), ("month", "2\n3")]
    )
    def test_initial_grain_determines_partition_pruning(
        self, spark, tmp_path, grain, ids
    ):
        Warehouse(spark, str(tmp_path), grain).create(VISITS)
        release = commit_rows(Warehouse(spark, str(tmp_path)), VISITS, THREE_MONTH_ROWS)
        assert release.grain == grain
        assert_matches_csv(
            release.read_since(VISITS, date(2024, 2, 1)).select("id"), ids
        )

    def test_insert_if_absent_keeps_existing_rows_and_first_row_per_new_key(
        self, spark, warehouse
    ):
        commit_rows(warehouse, NAMES, "1,stored")
        batch_df = create_df(spark, NAMES, "1,again\n2,b\n2,a")
        for expected in (1, 0):
            with warehouse.change() as draft:
                assert (
                    insert_if_absent(draft, NAMES, batch_df, order=["name"]).count()
                    == expected
                )
        assert_matches_csv(warehouse.read(NAMES), "1,stored\n2,a")

    def test_upsert_moves_row_across_partitions_without_rewriting_other_files(
        self, spark, warehouse
    ):
        previous_release = commit_rows(warehouse, VISITS, THREE_MONTH_ROWS)
        with warehouse.change() as draft:
            upsert(draft, VISITS, create_df(spark, VISITS, "1,2024-03-01,moved"))
        assert_matches_csv(
            warehouse.read(VISITS), "1,2024-03-01,moved\n2,2024-02-01,b\n3,2024-03-15,c"
        )
        assert_matches_csv(
            previous_release.read_unshared(VISITS, warehouse.current()).select("id"),
            "1",
        )

    def test_shallow_clone_never_modifies_source_files(
        self, spark, warehouse, tmp_path
    ):
        source = tmp_path / "source" / "visits.parquet"
        write_table(source, VISITS, THREE_MONTH_ROWS)
        original_bytes = source.read_bytes()
        shallow_clone_tables(
            warehouse, TableFolder(spark, str(source.parent)), [VISITS]
        )
        with warehouse.change() as draft:
            upsert(draft, VISITS, create_df(spark, VISITS, "2,2024-02-01,changed"))
        assert_matches_csv(
            warehouse.read(VISITS), THREE_MONTH_ROWS.replace(",b", ",changed")
        )
        assert source.read_bytes() == original_bytes
        with pytest.raises(AlreadyBuiltError):
            shallow_clone_tables(
                warehouse, TableFolder(spark, str(source.parent)), [VISITS]
            )

    def test_compaction_preserves_rows_and_does_not_delete_superseded_folders(
        self, spark, warehouse
    ):
        commit_rows(warehouse, VISITS, THREE_MONTH_ROWS)
        with warehouse.change() as draft:
            draft.append(VISITS, create_df(spark, VISITS, "4,2024-03-16,d"))
        assert [maintenance.compact(warehouse, VISITS) for _ in range(2)] == [1, 0]
        assert_matches_csv(
            warehouse.read(VISITS), THREE_MONTH_ROWS + "\n4,2024-03-16,d"
        )
        superseded = [
            Path(path)
            for path in maintenance.list_superseded_folders(warehouse, keep_releases=1)
        ]
        assert [path.name for path in superseded if path.exists()] == [
            "period=2024-03-01"
        ] * 2
        assert maintenance.list_superseded_folders(warehouse, keep_releases=2) == []

    def test_release_file_can_be_created_only_once(self, spark, tmp_path):
        release_file = StoragePath(spark, str(tmp_path / "1.json"))
        assert [release_file.create_text(text) for text in ("first", "second")] == [
            True,
            False,
        ]
        assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
            ("1.json", "first")
        ]

    @pytest.mark.parametrize(
        "table", [BI_USER_DAILY, FACT_DAILY_ACTIVITY], ids=lambda table: table.name
    )
    def test_single_day_filter_reads_only_matching_file(self, spark, warehouse, table):
        release = commit_rows(
            warehouse, table, "2024-01-30,u\n2024-01-31,u\n2024-01-31,v\n2024-02-01,u"
        )
        register_views(release)
        day_filter = f"{table.dated_by} = '2024-01-31'"
        sandbox_df = create_sandbox(spark, warehouse.root, [table]).read(table)
        for df in (release.read(table), sandbox_df, spark.table(table.flat_name)):
            assert_matches_csv(df.where(day_filter), "2024-01-31,u\n2024-01-31,v")
            assert count_files_read(df.where(day_filter)) == 1

    @pytest.mark.parametrize(
        "table",
        [VISITS, replace(VISITS, partitioned_by_date=True)],
        ids=["by_grain", "by_date"],
    )
    def test_upsert_rewrites_only_files_with_matching_keys(
        self, spark, tmp_path, table
    ):
        warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            previous_release = commit_rows(
                warehouse, table, "1,2024-01-01,a\n2,2024-01-01,b\n3,2024-01-02,c"
            )
        with warehouse.change() as draft:
            upsert(
                draft,
                table,
                create_df(spark, table, "2,2024-01-01,changed\n4,2024-01-02,new"),
            )
        assert_matches_csv(
            warehouse.read(table).select("id", "note"), "1,a\n2,changed\n3,c\n4,new"
        )
        assert_matches_csv(
            previous_release.read_unshared(table, warehouse.current()), "2,2024-01-01,b"
        )
        assert maintenance.list_superseded_folders(warehouse, keep_releases=1) == []


class TestKeyIndex:
    @pytest.mark.usefixtures("no_broadcast")
    @pytest.mark.parametrize("batch_rows", [10, 10**11])
    def test_only_batch_is_shuffled_regardless_of_size(
        self, spark, tmp_path, batch_rows
    ):
        warehouse = Warehouse(spark, str(tmp_path), key_buckets=3)
        commit_rows(warehouse, VISITS, THREE_MONTH_ROWS)
        with warehouse.change() as draft:
            insert_if_absent(draft, VISITS, create_df(spark, VISITS, "4,2024-04-01,d"))
            with KeyIndex(draft, VISITS).matching(
                spark.range(batch_rows).selectExpr("int(id) AS id")
            ) as matched_df:
                stored_side, _, batch_side = get_physical_plan(matched_df).partition(
                    "Bucketed: true"
                )
        assert "Exchange" not in stored_side and "Exchange" in batch_side

    def test_index_stays_consistent_across_all_write_types(self, spark, warehouse):
        def insert_rows(csv_rows):
            with warehouse.change() as draft:
                return {
                    row.id
                    for row in insert_if_absent(
                        draft, VISITS, create_df(spark, VISITS, csv_rows)
                    ).collect()
                }

        commit_rows(warehouse, VISITS, THREE_MONTH_ROWS)
        assert insert_rows("1,2030-01-01\n4,2024-01-01") == {4}
        with warehouse.change() as draft:
            draft.append(VISITS, create_df(spark, VISITS, "5,2024-01-01"))
        for day in ("2024-06-01", "2024-07-01"):
            with warehouse.change() as draft:
                upsert(draft, VISITS, create_df(spark, VISITS, f"6,{day}"))
        assert insert_rows(
            "4,2030-01-01\n5,2030-01-01\n6,2030-01-01\n7,2030-01-01"
        ) == {7}
        assert warehouse.read(VISITS).count() == 7
        commit_rows(warehouse, VISITS, "2,2024-01-01")
        assert insert_rows("1,2024-01-01\n2,2024-01-01") == {1}


class TestScratch:
    def test_materialize_writes_to_checkpoint_folder(self, spark):
        df = materialize(spark.range(3))
        assert df.count() == 3
        assert all(
            get_checkpoint_folder(spark).removeprefix("file:") in path
            for path in df.inputFiles()
        )

    def test_staged_files_are_deleted_on_context_exit(self, spark):
        with staged(spark.range(3)) as staged_df:
            files = [
                Path(path.removeprefix("file://")) for path in staged_df.inputFiles()
            ]
            assert files and all(path.exists() for path in files)
        assert not any(path.exists() for path in files)

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(SubtideError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(session)
        session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
        assert get_checkpoint_folder(session) == "hdfs:///shared"


class TestCsv:
    def test_round_trip_preserves_edge_case_strings(self, spark, tmp_path):
        texts = [
            None,
            "NA",
            "null",
            " padded\t",
            "a,b",
            '"quoted"',
            'a""b',
            "back\\",
            '\\"',
            "#first",
            "製造",
        ]
        texts += ["x" * 50_000]
        texts += ["two\nlines", "two\r\nlines", "two\rlines"]
        df = create_df(
            spark, "text string, rate double", [(text, 1e-7 / 3) for text in texts]
        ).coalesce(1)
        write_csv(df, str(tmp_path))
        assert sorted(
            read_csv(spark, str(tmp_path), df.schema).collect(), key=str
        ) == sorted(df.collect(), key=str)

    def test_max_rows_per_read_task_is_unchanged_when_export_doubles(
        self, spark, tmp_path
    ):
        def measure_max_rows_per_task(row_count):
            df = spark.range(row_count, numPartitions=1).selectExpr(
                "id", r"'two\nlines' AS text"
            )
            write_csv(df, str(tmp_path))
            actual = read_csv(spark, str(tmp_path), df.schema)
            rows_per_task = dict(
                actual.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
                .collect()
            )
            assert (
                sum(rows_per_task.values()) == row_count
                and df.exceptAll(actual).isEmpty()
            )
            return max(rows_per_task.values())

        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            assert measure_max_rows_per_task(300_000) == measure_max_rows_per_task(
                600_000
            )

    def test_export_respects_session_max_records_per_file(self, spark, tmp_path):
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
            write_csv(spark.range(3, numPartitions=1), str(tmp_path))
        assert sorted(path.read_text() for path in tmp_path.glob("*.csv")) == [
            "id\n0\n1\n",
            "id\n2\n",
        ]

    def test_reads_crlf_line_endings_and_byte_order_mark(self, spark, tmp_path):
        (tmp_path / "in.csv").write_bytes('﻿a,b\r\n1,"x\ny"\r\n2,\r\n'.encode())
        assert_rows_equal(
            read_csv(spark, str(tmp_path)).select("a", "b"),
            [("1", "x\ny"), ("2", None)],
        )

    def test_empty_export_overwrites_previous_export_and_writes_header(
        self, spark, tmp_path
    ):
        write_csv(
            spark.range(3, numPartitions=3).selectExpr("id", "'a' AS name"),
            str(tmp_path),
        )
        write_csv(NAMES.empty(spark), str(tmp_path))
        assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id,name\n"]
        assert read_csv(spark, str(tmp_path)).isEmpty()

    def test_failed_export_preserves_previous_export(self, spark, tmp_path):
        write_csv(spark.range(2), str(tmp_path))
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write_csv(
                spark.range(2).selectExpr("if(id = 1, raise_error('lost'), 7) AS id"),
                str(tmp_path),
            )
        assert_matches_csv(read_csv(spark, str(tmp_path)), "0\n1")

    @pytest.mark.parametrize("steps", [0, 1, 2])
    def test_interrupted_publish_never_mixes_old_and_new_files(
        self, spark, tmp_path, monkeypatch, steps
    ):
        folder, completed = tmp_path / "export", []

        def inject_failure(method):
            def wrapper(*args):
                if len(completed) == steps:
                    raise InterruptedError
                completed.append(method(*args))

            return wrapper

        write_csv(
            spark.range(100, numPartitions=4).selectExpr("'old' AS age"), str(folder)
        )
        for name in ("move_to", "write_text"):
            monkeypatch.setattr(
                StoragePath, name, inject_failure(getattr(StoragePath, name))
            )
        with pytest.raises(InterruptedError):
            write_csv(
                spark.range(100, numPartitions=2).selectExpr("'new' AS age"),
                str(folder),
            )
        actual = [
            line
            for path in folder.glob("*.csv")
            for line in path.read_text().split()[1:]
        ]
        expected = [(["old"] * 100, True), ([], False), (["new"] * 100, False)][steps]
        assert (actual, (folder / SUCCESS_MARKER).exists()) == expected

    def test_export_rejects_folder_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.csv").write_text("mine")
        with pytest.raises(AlreadyBuiltError, match="notes.csv"):
            write_csv(NAMES.empty(spark), str(tmp_path))
        assert (tmp_path / "notes.csv").read_text() == "mine"

    def test_read_fails_on_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "one.csv").write_text("a,b\n1,2\n")
        (tmp_path / "two.csv").write_text("b,a\n2,1\n")
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv(spark, str(tmp_path)).collect()
