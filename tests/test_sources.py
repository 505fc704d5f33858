"""Tests for stored tables, CSV readers, ingestion and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import to_sorted_pandas
from tillwatch.errors import InputError
from tillwatch.operators.quality import validate_labels
from tillwatch.plans.ingest import (
    ingest_exports,
    ingested_payments,
    get_quarantine_table,
)
from tillwatch.runtime import get_shared_dir
from tillwatch.sources import stores
from tillwatch.sources.files import read_lines, read_payments
from tillwatch.sources.stores import StoredTable, partition_by_range
from tillwatch.sources.synthetic import generate_synthetic_payments


class TestStoredTable:
    @pytest.fixture(
        params=[
            {},
            {"file_format": "json"},
            {"slice_by": partition_by_range("key", 2)},
        ],
        ids=str,
    )
    def table(self, spark, tmp_path, request):
        return StoredTable(spark, str(tmp_path / "table"), ["key"], **request.param)

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.sql(
            f"SELECT * FROM VALUES {str(list(pairs))[1:-1]} AS t(key, value)"
        )

    @staticmethod
    def content(table):
        return sorted(map(tuple, table.read().collect()))

    def test_reading_missing_table_raises(self, table):
        assert not table.exists()
        with pytest.raises(InputError):
            table.read()

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows, spark):
        table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
        table.upsert(rows((1, "e"), (4, "f")))
        table.upsert(rows((4, "g")), covering=rows((3, ""), (4, "")))
        table.insert_missing(rows((2, "ignored"), (3, "back")))
        expected = [(1, "e"), (2, "c"), (3, "back"), (4, "g")]
        assert self.content(table) == expected
        StoredTable(spark, table.path).compact()
        assert self.content(table) == expected and len(table.live_folders()) == 1
        table.upsert(rows((1, "h")))
        assert self.content(table) == [(1, "h"), *expected[1:]]

    def test_partition_compaction_preserves_updates_and_deletes(
        self, rows, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stores, "MAX_WRITES_PER_SLICE", 2)
        table = StoredTable(
            spark, str(tmp_path), ["key"], slice_by=partition_by_range("key", 10)
        )
        table.replace(rows((1, "a")).where("false"))
        assert self.content(table) == []
        table.upsert(rows((1, "a"), (2, "b"), (10, "c")))
        table.upsert(rows((1, "d")))
        table.upsert(rows((3, "e")), covering=rows((2, "")))
        assert (
            self.content(table) == [(1, "d"), (3, "e"), (10, "c")]
            and len(table.live_folders()) == 2
        )

    def test_upsert_newer_ignores_stale_rows(self, table, rows):
        table.upsert_newer(rows((1, 5), (2, 5)), ["value"])
        table.upsert_newer(rows((1, 4), (2, 6), (3, 1)), ["value"])
        assert self.content(table) == [(1, 5), (2, 6), (3, 1)]

    def test_failed_write_leaves_table_unchanged(self, table, rows, spark):
        table.replace(rows((1, "a")))
        failing_col = when(col("id") == 8, raise_error("lost")).otherwise(1)
        with pytest.raises(PySparkException):
            table.replace(spark.range(9).select(failing_col.alias("key")))
        assert self.content(table) == [(1, "a")]
        table.append(rows((2, "b")).withColumn("added", lit(True)))
        assert self.content(table) == [(1, "a", None), (2, "b", True)]


class TestCsvFiles:
    def test_maps_columns_by_name_and_numbers_rows(self, spark, tmp_path):
        (tmp_path / "payments.csv").write_text(
            '"Class",Amount,Time\n"1",2.5,7\n0,NA,8\n'
        )
        payments = read_payments(spark, str(tmp_path / "payments.csv")).orderBy(
            "txn_id"
        )
        assert [row.asDict() for row in payments.collect()] == [
            {"txn_id": 1, "class_label": 1, "amount": 2.5, "time_s": 7.0},
            {"txn_id": 2, "class_label": 0, "amount": None, "time_s": 8.0},
        ]

    def test_line_numbers_are_preserved_across_file_splits(self, spark, tmp_path):
        (tmp_path / "long.csv").write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        lines = to_sorted_pandas(read_lines(session, str(tmp_path)), "line_no")
        assert (
            lines.raw_line.astype(int).tolist()
            == lines.line_no.tolist()
            == list(range(1, 3001))
        )

    def test_missing_input_raises(self, blank_workspace):
        with pytest.raises(InputError):
            read_payments(blank_workspace.spark, blank_workspace.location("absent.csv"))
        with pytest.raises(InputError):
            blank_workspace.history()


class TestIngest:
    def test_reingesting_file_replaces_its_payments_and_quarantined_rows(
        self, blank_workspace
    ):
        def ingest_file(name, text):
            path = Path(blank_workspace.data_dir) / name
            path.write_text(text)
            return ingest_exports(
                blank_workspace, read_lines(blank_workspace.spark, str(path))
            )

        # The malformed lines are synthetic test data.
        ingest_file("other.csv", "Time,Amount,Class\n1,10,0\n2\n")
        ingest_file("export.csv", "Time,Amount,Class\n1,20,0\n2,oops,1\n3,30,0\n")
        assert get_quarantine_table(blank_workspace).read().count() == 2

        assert ingest_file("export.csv", "Time,Amount,Class\r\n1,21,0\r\n").count() == 3
        payments = to_sorted_pandas(
            read_payments(
                blank_workspace.spark, ingested_payments(blank_workspace).path
            ),
            "amount",
        )
        assert payments.amount.tolist() == [10, 21] and set(payments.txn_id) == {1, 2}
        [quarantined] = get_quarantine_table(blank_workspace).read().collect()
        assert (quarantined.line_no, quarantined.status, quarantined.raw_line) == (
            3,
            "malformed",
            "2",
        )

    def test_empty_input_raises(self, workspace):
        with pytest.raises(InputError):
            ingest_exports(workspace, workspace.read("csv_lines").where("false"))


def test_synthetic_payments_match_expected_distribution(spark):
    payments = generate_synthetic_payments(spark, 40_000, fraud_rate=0.05)
    assert validate_labels(payments, expected_rows=40_000).first().passed
    pdf = to_sorted_pandas(payments, "txn_id")
    normal = pdf[pdf.class_label == 0]
    fraud = pdf[pdf.class_label == 1]
    assert (
        pdf.time_s.is_monotonic_increasing
        and pdf.class_label.mean() == pytest.approx(0.05, abs=0.005)
    )
    assert (
        normal.v9.mean(),
        normal.v9.std(),
        normal.v9.corr(normal.v10),
    ) == pytest.approx((0, 1, 0), abs=0.02)
    assert (normal.amount.mean(), fraud.amount.mean()) == pytest.approx(
        (88.35, 88.35 * 2.25), rel=0.08
    )
    assert fraud.v1.std() > 1.05 > fraud.v9.std()


class TestSharedFolder:
    @staticmethod
    def cluster_session(conf):
        """Return a stub of a cluster SparkSession, since tests cannot start a real one."""
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_uses_configured_checkpoint_dir(self):
        assert (
            get_shared_dir(
                self.cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
            )
            == "hdfs:///shared"
        )

    def test_cluster_does_not_fall_back_to_local_dir(self):
        with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
            get_shared_dir(self.cluster_session({}))
