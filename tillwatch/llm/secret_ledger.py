"""Incremental secret scanning over every historical version of a set of texts.

Each version maps to a content-addressed blob, identified by its SHA-256. A ledger records which rule versions
each blob has been scanned with and their findings, including empty results. A run scans only the (blob, rule
version) pairs missing from the ledger, once each regardless of how many paths share the blob, and then joins the
findings back to all paths. The ledger is an append-only Parquet table of offsets; it never stores text or secrets.

Ledger rows are independent and are merged by set union, so an interrupted run leaves a valid ledger that the next
run completes.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.batches import make_record_batch, temp_column_name, to_utf8_bytes
from tillwatch.llm.secret_rules import DEFAULT_RULES, SecretRule
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, register_pickle_by_value, records_to_df
from tillwatch.sources.folders import HadoopPath

register_pickle_by_value(__name__)

_POSITION_FIELDS = "start: int, end: int, secret_start: int, secret_end: int"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<struct<rule: string, {_POSITION_FIELDS}>>"
SPANS_TYPE = f"array<struct<kind: string, {_POSITION_FIELDS}>>"

REDACTION_MASK = "[REDACTED]"


class SecretLedger:
    """The scan ledger stored at `path`, scoped to the given rules. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._path = path
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the versions of the `rules` applied and their `findings`."""
        if not HadoopPath(self._spark, self._path).exists():
            return records_to_df(self._spark, [], LEDGER_SCHEMA)
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def scan(
        self, df: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Update the ledger and add a `spans` column, sorted by start offset and then by rule order.

        `keys` identify a version of a text, e.g. a path and a revision. Each span has a `kind`, the `start` and `end`
        of the match, and the offsets of the secret within it. Null and empty texts share a blob and have no spans.
        """
        self.update(df, keys, text)
        return self._with_spans(df, text, "spans")

    def redact(
        self, df: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Update the ledger and replace each secret in `text` with `REDACTION_MASK`.

        Overlapping secrets are replaced by a single mask. Nulls are preserved.
        """
        self.update(df, keys, text)
        spans_col = temp_column_name("spans")
        scanned_df = self._with_spans(df, text, spans_col)
        return scanned_df.withColumn(
            text, _redact_column(col(text), col(spans_col))
        ).drop(spans_col)

    def update(
        self, df: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger, append the results and return the pair count."""
        hashed_df = df.select(
            _content_hash(text).alias("blob"),
            xxhash64(*keys).alias("holder"),
            to_utf8_bytes(text).alias("content"),
        )
        # Compare only hashes against the ledger. Pick one source row (`holder`) per blob to supply its content.
        blobs = hashed_df.groupBy("blob").agg(F.min("holder").alias("holder"))
        applied_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("applied"))
        )
        active_rules = lit(list(self._rules)).cast("array<string>")
        missing_rules = coalesce(array_except(active_rules, "applied"), active_rules)
        pending_df = materialize(
            blobs.join(applied_df, "blob", "left").where(size(missing_rules) > 0)
        )
        n_pairs, max_applied = pending_df.agg(
            F.sum(size(missing_rules)), F.max(array_size("applied"))
        ).first()
        if not n_pairs:
            return 0

        to_scan = join_lookup(
            hashed_df,
            pending_df,
            ["blob", "holder"],
            row_bytes=192 + 32 * (max_applied or 0),
        )
        self._apply_rules(
            to_scan.select("blob", missing_rules.alias("rules"), "content")
        ).write.parquet(self._path, "append")
        return n_pairs

    def _apply_rules(self, pending_df: DataFrame) -> DataFrame:
        rules = self._rules
        schema = StructType.fromDDL(LEDGER_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def scan_blob(content: bytes, rule_versions: list[str]) -> list[tuple]:
            text = content.decode(errors="replace")
            return [
                (version, *positions)
                for version in rule_versions
                for positions in rules[version].find(text)
            ]

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Deduplicate by blob: duplicate input rows have the same `holder`, so all of them match the join.
                deduped = batch.take(
                    list(
                        {
                            blob: i for i, blob in enumerate(batch["blob"].to_pylist())
                        }.values()
                    )
                )
                contents = (content.as_py() for content in deduped["content"])
                findings = list(map(scan_blob, contents, deduped["rules"].to_pylist()))
                yield make_record_batch(
                    [deduped["blob"], deduped["rules"], findings], arrow_schema
                )

        return pending_df.mapInArrow(scan_batches, schema)

    def _with_spans(self, df: DataFrame, text: str, spans_col: str) -> DataFrame:
        active_rules = lit(list(self._rules)).cast("array<string>")
        kinds = lit([rule.kind for rule in self._rules.values()]).cast("array<string>")

        def to_sortable_span(finding: Column) -> Column:
            rule_index = array_position(active_rules, finding["rule"]).cast("int")
            positions = (
                finding[field].alias(field)
                for field in ("start", "end", "secret_start", "secret_end")
            )
            span = struct(element_at(kinds, rule_index).alias("kind"), *positions)
            return struct(
                finding["start"].alias("start"),
                rule_index.alias("number"),
                span.alias("span"),
            )

        active_findings = F.filter(
            "findings", lambda finding: array_contains(active_rules, finding["rule"])
        )
        blob_col = temp_column_name("blob")
        # Explode and aggregate to deduplicate, since `array_distinct` would compare every pair of a blob's findings.
        spans_df = materialize(
            self.entries()
            .select(
                col("blob").alias(blob_col), explode(active_findings).alias("finding")
            )
            .groupBy(blob_col)
            .agg(
                sort_array(collect_set(to_sortable_span(col("finding"))))["span"].alias(
                    spans_col
                )
            )
        )
        mean_spans = spans_df.agg(zeroifnull(ceil(avg(size(spans_col))))).first()[0]
        hashed_df = df.withColumn(blob_col, _content_hash(text)).drop(spans_col)
        joined_df = join_lookup(
            hashed_df, spans_df, [blob_col], "left", row_bytes=128 + 80 * mean_spans
        )
        return joined_df.withColumn(
            spans_col, coalesce(spans_col, array().cast(SPANS_TYPE))
        ).drop(blob_col)


def _content_hash(text: str) -> Column:
    return unhex(sha2(to_utf8_bytes(text), 256))


def _redact_column(text: Column, spans: Column) -> Column:
    """Mask the secrets that `spans` locates in `text`. Only texts with at least one span are sent to Python.

    A UDF is used because Spark scans from the start of the text for each substring, which is quadratic for texts
    with many matches, such as a long list of hashes.
    """

    @arrow_udf("string")
    def redact_udf(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), starts, ends)
        return pa.array(
            [
                raw and _redact_text(raw, start.as_py(), end.as_py())
                for raw, start, end in rows
            ],
            pa.string(),
        )

    content_to_redact = when(size(spans) > 0, text.cast("binary"))
    return coalesce(
        redact_udf(content_to_redact, spans["secret_start"], spans["secret_end"]), text
    )


def _redact_text(content: bytes, starts: list[int], ends: list[int]) -> str:
    text = content.decode(errors="replace")
    unredacted_parts = []
    position = 0
    for start, end in sorted(zip(starts, ends)):
        if start >= position:
            unredacted_parts.append(text[position:start])
        position = max(position, end)
    return REDACTION_MASK.join([*unredacted_parts, text[position:]])
