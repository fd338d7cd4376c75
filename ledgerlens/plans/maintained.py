"""Incremental maintenance of the silver table, the feature layer and the gold user table.

Before a batch modifies silver, the affected accounts and hours are written to a write-ahead journal.
Features and gold are then recomputed from silver for the journal entries newer than their own last
committed batch. If a run fails between two layers, the next call brings the stale ones up to date.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from ledgerlens.functions.clock import hour_number
from ledgerlens.operators import features, risk
from ledgerlens.operators.activity import AccountFeatureSpec, add_account_features
from ledgerlens.operators.cleaning import filter_types
from ledgerlens.operators.days import collect_distinct_days
from ledgerlens.operators.joins import join_lookup_table, prefilter
from ledgerlens.plans import incremental
from ledgerlens.plans.risk_mart import CHECKS_FOLDER, check_gold
from ledgerlens.schema import LABEL, LEDGER, TRANSACTION_COLUMNS, numeric_columns
from ledgerlens.scratch import create_literal_df, stash
from ledgerlens.session import run_concurrently, run_jobs_concurrently
from ledgerlens.sources.keyed_table import BatchFolders, KeyedTable

_CHANGE_SCOPE_COLUMNS = ("step", "type", "nameOrig", "nameDest")
# Within a step, merged rows sort after the original ledger rows and are ordered by their values.
_TIE_BREAK = ("is_merged", "txn_id", "values")


def _with_identity_columns(silver_df: DataFrame) -> DataFrame:
    """Filter to transfers and cash-outs and add the columns that identify each row.

    Merged rows have no ``txn_id`` but are immutable, so the ``values`` struct identifies them.
    """
    is_merged = isnull("txn_id")
    identity_columns = {
        "is_merged": is_merged,
        "values": when(is_merged, struct(*TRANSACTION_COLUMNS)),
    }
    return filter_types(silver_df).select(*LEDGER.names).withColumns(identity_columns)


def _with_row_key(df: DataFrame) -> DataFrame:
    row_hash = sha2(to_json("values"), 256)
    row_key = when(col("is_merged"), row_hash).otherwise(col("txn_id").cast("string"))
    return df.select(row_key.alias("row_key"), "*").drop("is_merged", "values")


def _build_all_features(silver_df: DataFrame) -> DataFrame:
    return _with_row_key(
        features.build_transaction_features(
            _with_identity_columns(silver_df), _TIE_BREAK
        )
    )


def _revised_columns(wanted: AccountFeatureSpec) -> list[str]:
    """Return the columns a batch can update for one account side.

    Only history features depend on the label, so only specs with history include it.
    """
    return [*wanted.columns, LABEL] if wanted.history else wanted.columns


def _build_gold(silver_df: DataFrame) -> DataFrame:
    return risk.user_risk(risk.compute_user_features(silver_df))


def _hour() -> Column:
    """Return the step as an hour number, replacing nulls with a sentinel that sorts first."""
    return coalesce(hour_number(), lit(-(2**62)))


class FeatureChanges(NamedTuple):
    """Rows to add to a :class:`FeatureLayer`, and the revised columns per affected account side."""

    added: DataFrame
    revised: Mapping[AccountFeatureSpec, DataFrame]


class FeatureLayer:
    """Merge-on-read feature table keyed by ``row_key``, with a revision table per account side.

    A late-arriving row or verdict changes a few columns in all later rows of its account. Storing
    only those columns avoids reading, merging and rewriting full rows for each batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        empty_df = _build_all_features(create_literal_df(spark, [], LEDGER.toDDL()))

        def create_table(table_path: str, columns: list[str]) -> KeyedTable:
            return KeyedTable(
                spark,
                table_path,
                empty_df.select(columns).schema.toNullable(),
                ["row_key"],
            )

        self._rows = create_table(path, empty_df.columns)
        self._sides = {
            spec: create_table(
                f"{path}/{spec.side.prefix}", ["row_key", *_revised_columns(spec)]
            )
            for spec in features.ACCOUNT_FEATURES
        }

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, or None if the layer is empty."""
        return self._rows.last_batch_id()

    def upsert(self, changes: FeatureChanges, batch_id: int) -> None:
        """Upsert one batch. The added rows are written last, which commits the batch."""

        def upsert_revisions(spec: AccountFeatureSpec) -> None:
            self._sides[spec].upsert(changes.revised[spec], batch_id)

        run_concurrently(
            self._rows.spark, upsert_revisions, changes.revised, len(self._sides)
        )
        self._rows.upsert(changes.added, batch_id)

    def read(self) -> DataFrame:
        """Return the committed feature rows with their latest revisions applied."""
        next_batch_id = (self.last_batch_id() or 0) + 1
        features_df = self._rows.read(before=next_batch_id)
        for spec, table in self._sides.items():
            aliases = {name: f"_revised_{name}" for name in _revised_columns(spec)}
            revised_df = table.read(before=next_batch_id).withColumnsRenamed(aliases)
            latest_columns = {
                name: coalesce(alias, name) for name, alias in aliases.items()
            }
            features_df = features_df.join(revised_df, "row_key", "left").withColumns(
                latest_columns
            )
        return features_df.select(*self._rows.schema.names)


class MaintainedLayers:
    """Manages ``silver``, ``features``, ``gold``, ``checks`` and ``journal`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        empty_df = create_literal_df(spark, [], LEDGER.toDDL())
        gold_schema = _build_gold(empty_df).schema.toNullable()
        journal_schema = (
            empty_df.select(*_CHANGE_SCOPE_COLUMNS)
            .schema.toNullable()
            .add("is_insert", "boolean")
        )
        self.silver = incremental.silver_table(spark, f"{root}/silver")
        self.features = FeatureLayer(spark, f"{root}/features")
        self.gold = KeyedTable(spark, f"{root}/gold", gold_schema, ["user_id"])
        self._journal = BatchFolders(spark, f"{root}/journal", journal_schema)
        self._spark = spark
        self._checks = f"{root}/{CHECKS_FOLDER}"

    def start(self, ledger_df: DataFrame) -> None:
        """Initialize the silver, feature and gold layers from the ledger."""
        run_jobs_concurrently(
            self._spark,
            lambda: incremental.init_silver_table(ledger_df, self.silver.path),
            lambda: self.features.upsert(
                FeatureChanges(_build_all_features(ledger_df), {}), batch_id=0
            ),
        )
        # Write gold last, because its first batch marks initialization as complete.
        self.gold.upsert(_build_gold(ledger_df), batch_id=0)

    def deliver(
        self, loads: DataFrame | None = None, verdicts: DataFrame | None = None
    ) -> DataFrame:
        """Apply a batch of bronze loads or verdicts to all layers and return gold's check results.

        Batches may be split, reordered and replayed. After a failure, retry the last batch.
        """
        if self.gold.last_batch_id() is None:
            raise RuntimeError("the layers have not been started")
        self.silver.recover()
        if loads is not None:
            self._insert(loads)
        if verdicts is not None:
            self._relabel(verdicts)
        update_features = partial(self._catch_up, self.features, self._feature_rows)
        _, checks_df = run_jobs_concurrently(
            self._spark, update_features, self._update_and_check_gold
        )
        return checks_df

    def _update_and_check_gold(self) -> DataFrame:
        self._catch_up(self.gold, self._user_rows)
        return check_gold(self.gold.read(), self._checks)

    def _catch_up(self, table: FeatureLayer | KeyedTable, recompute: Callable) -> None:
        last_applied_id = table.last_batch_id()
        if pending_ids := [
            batch_id
            for batch_id in self._journal.batch_ids()
            if batch_id > last_applied_id
        ]:
            table.upsert(
                recompute(self._journal.read_batches(pending_ids)), pending_ids[-1]
            )

    def _record(self, changed_df: DataFrame, is_insert: bool) -> None:
        journal_df = changed_df.select(
            *_CHANGE_SCOPE_COLUMNS, lit(is_insert).alias("is_insert")
        )
        self._journal.write(journal_df, max(self._journal.batch_ids(), default=0) + 1)

    def _insert(self, loads: DataFrame) -> None:
        inserts_df = stash(incremental.find_rows_to_insert(self.silver, loads)).frame
        if not inserts_df.isEmpty():
            self._record(inserts_df, is_insert=True)
            self.silver.append(inserts_df)

    def _relabel(self, verdicts: DataFrame) -> None:
        if label_updates := incremental.plan_label_updates(self.silver, verdicts):
            self._record(label_updates.relabelled, is_insert=False)
            self.silver.replace_days(label_updates.whole_days)

    def _user_rows(self, journal_df: DataFrame) -> DataFrame:
        return _build_gold(prefilter(self.silver.read(), journal_df, ["nameOrig"]))

    def _feature_rows(self, journal_df: DataFrame) -> FeatureChanges:
        """Compute changes for all affected rows. Unaffected account sides keep their features."""
        specs = features.ACCOUNT_FEATURES
        revision_jobs = (partial(self._side, journal_df, spec) for spec in specs)
        added_df, *revised_dfs = run_jobs_concurrently(
            self._spark, partial(self._added, journal_df), *revision_jobs
        )
        revised_by_spec = {
            spec: df for spec, df in zip(specs, revised_dfs) if df is not None
        }
        return FeatureChanges(added_df, revised_by_spec)

    def _added(self, journal_df: DataFrame) -> DataFrame:
        """Return inserted rows with row-level features. Account features are added as revisions."""
        inserts_df = filter_types(journal_df.filter("is_insert")).select(
            *_CHANGE_SCOPE_COLUMNS
        )
        days = collect_distinct_days(inserts_df)
        merged_df = _with_identity_columns(self.silver.read(days)).filter("is_merged")
        if days:
            merged_df = join_lookup_table(
                merged_df, inserts_df.distinct(), _CHANGE_SCOPE_COLUMNS, "left_semi"
            )
        features_df = features.add_row_features(_with_row_key(merged_df))
        return features.fill_numeric(
            features_df, subset=numeric_columns(features_df, exclude=["txn_id"])
        )

    def _side(
        self, journal_df: DataFrame, wanted: AccountFeatureSpec
    ) -> DataFrame | None:
        """Recompute one side's columns for each affected account, from its earliest changed hour.

        Return None if no accounts are affected.
        """
        account_column = wanted.side.account
        columns = _revised_columns(wanted)
        changes_df = filter_types(
            journal_df if LABEL in columns else journal_df.filter("is_insert")
        )
        if changes_df.isEmpty():
            return None
        start_hours = stash(
            changes_df.groupBy(account_column).agg(F.min(_hour()).alias("since"))
        )
        silver_df = _with_identity_columns(self.silver.read()).select(
            account_column, "step", "amount", LABEL, *_TIE_BREAK
        )
        history_df = stash(
            join_lookup_table(silver_df, start_hours, [account_column], "inner")
        ).frame
        recomputed_df = add_account_features(history_df, [wanted], _TIE_BREAK).filter(
            _hour() >= col("since")
        )
        revised_df = _with_row_key(recomputed_df).select("row_key", *columns)
        return features.fill_numeric(
            features.fill_sentinel(revised_df, [wanted.side.delta_step])
        )
