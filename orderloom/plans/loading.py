"""Fully reload the warehouse from an extract of raw order lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.operators import cleaning
from orderloom.operators.constraints import constraint_summary
from orderloom.operators.frames import union_all
from orderloom.operators.modelling import LINE_NO, build_star, key_breakers
from orderloom.operators.sizing import fits_broadcast
from orderloom.plans.updating import rebuild_summaries
from orderloom.schemas import MODEL_TABLES, WAREHOUSE_TABLES, StarSchema, Table
from orderloom.scratch import materialize, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.exports import ExportFolder, export_clean_csv
from orderloom.sources.store import Release, TableStore

QUARANTINED_LINES = "quarantined_lines"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """The extract's row count per model table and violation count per failed constraint."""

    counts: dict[str, int]
    violations: dict[str, int]

    @property
    def loaded(self) -> bool:
        return not self.violations


def create_tables(store: TableStore) -> None:
    """Create an empty table for each of the seven warehouse tables missing from ``store``."""
    if not all(map(store.snapshot().has, WAREHOUSE_TABLES)):
        with store.release() as release:
            release.ensure(*WAREHOUSE_TABLES)


def clean_and_export(
    raw: DataFrame, exports: ExportFolder, position_cols: Sequence[str] = LINE_NO
) -> None:
    """Export an extract's star schema as CSV without loading it or enforcing key constraints."""
    with scratch_scope(raw.sparkSession):
        export_clean_csv(
            build_star(materialize(cleaning.clean_sales(raw), "clean"), position_cols),
            exports,
        )


def build_warehouse(
    raw: DataFrame,
    store: TableStore,
    position_cols: Sequence[str] = LINE_NO,
    exports: ExportFolder | None = None,
) -> LoadOutcome:
    """Overwrite all seven tables from ``raw``, or none if it violates a key constraint.

    The new model is validated before any table is committed, and a rejection is returned, not raised.
    A complete line with a non-numeric row ID also fails the load, because dropping it would lose a
    real sale. Exports are written in either case.
    """
    with scratch_scope(store.spark), store.release() as release:
        clean, bad_row_ids = _materialize_clean_lines(raw)
        release.replace_all(dict(build_star(clean, position_cols).tables()))
        staged = release.star()
        steps = [partial(_validate_model, staged)]
        if exports is not None:
            steps.append(partial(export_clean_csv, staged, exports))
        outcome, *_ = run_concurrently(store.spark, *steps)
        if bad_row_ids:
            outcome = LoadOutcome(
                outcome.counts, {"bad_row_ids": bad_row_ids, **outcome.violations}
            )
        _finalize_load(release, outcome)
    return outcome


def load_with_quarantine(
    raw: DataFrame, store: TableStore, position_cols: Sequence[str] = LINE_NO
) -> LoadOutcome:
    """Overwrite all seven tables from the valid lines of ``raw``.

    Invalid, duplicate and conflicting lines are written with their raw values and rejection reason to
    the ``quarantined_lines`` table in the same release.
    """
    raw = cleaning.normalize_extract(raw)
    with scratch_scope(store.spark), store.release() as release:
        clean = materialize(cleaning.clean_sales(raw), "clean")
        violations = materialize(key_breakers(clean, position_cols), "key-breakers")
        quarantined = union_all(
            [
                cleaning.find_rejected_lines(raw),
                raw.join(violations, list(position_cols)),
            ]
        )
        valid_lines = clean.join(violations, list(position_cols), "left_anti")
        # A broadcast anti join is as cheap as a filter; otherwise materialize to avoid one shuffle per table.
        star = build_star(
            (
                valid_lines
                if fits_broadcast(violations)
                else materialize(valid_lines, "loadable")
            ),
            position_cols,
        )
        quarantine_table = Table.like(QUARANTINED_LINES, quarantined)
        release.replace_all({**dict(star.tables()), quarantine_table: quarantined})
        outcome = _validate_model(release.star())
        _finalize_load(release, outcome, quarantine_table)
    return outcome


def _materialize_clean_lines(raw: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the clean lines so each table reads only its own columns, counting bad row IDs in the same pass."""
    observation = Observation()
    parsed = cleaning.parse_lines(raw).observe(
        observation, F.expr("count_if(row_id IS NULL) AS bad_row_ids")
    )
    clean = materialize(cleaning.filter_valid_lines(parsed), "clean")
    return clean, observation.get["bad_row_ids"]


def _validate_model(star: StarSchema) -> LoadOutcome:
    summary_by_table = {
        row.table_name: row for row in constraint_summary(star).collect()
    }
    counts, violations = {}, {}
    for name, table in zip(StarSchema._fields, MODEL_TABLES):
        row = summary_by_table[table.name]
        counts[name] = row.row_count
        violations[f"repeated_{table.key[0]}s"] = row.repeated_keys
        violations[f"orphan_{name}"] = row.orphan_rows
        violations[f"incomplete_{name}"] = row.incomplete_rows
    return LoadOutcome(
        counts, {rule: count for rule, count in violations.items() if count}
    )


def _finalize_load(
    release: Release, outcome: LoadOutcome, *retained_tables: Table
) -> None:
    if outcome.loaded:
        # Drop the old model's change, batch and file tracking state, which does not apply to the new model.
        release.keep_only(*MODEL_TABLES, *retained_tables)
        rebuild_summaries(release)
    else:
        log.warning("The load into %s is refused: %s", release.root, outcome.violations)
        release.abandon()
