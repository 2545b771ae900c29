"""End-to-end pipeline: read the ERP and portal files, write the star schema, audit report and action plan."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelwise.model.business import BusinessModel
from channelwise.plans.audit_report import compute_movement_totals, write_audit_report
from channelwise.plans.erp_reload import reload_erp
from channelwise.plans.plan_export import export_action_plan
from channelwise.plans.portal_exchange import load_portal_files
from channelwise.plans.star_refresh import refresh_star
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.session import run_concurrently
from channelwise.sources.portal_folder import read_folder
from channelwise.sources.store import Store

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    erp_folder: str,
    portal_folder: str,
    output: str,
    loaded_at: datetime,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
) -> DataFrame:
    """Write ``sources``, ``star``, ``audit`` and ``action_plan`` under ``output``, and return the action plan.

    Every stage overwrites its entire output, so an interrupted run is safe to retry.
    Nothing is overwritten unless the ERP files pass validation.

    Args:
        resume: if the last run was interrupted, reuse its load timestamp and skip its completed stages.
    """
    output = output.rstrip("/")
    sources_path = f"{output}/sources"
    journal = Store(spark, f"{output}/journal")
    if resume and journal.progress.get("unfinished"):
        loaded_at = datetime.fromisoformat(journal.progress["loaded_at"])
    else:
        journal.commit(loaded_at=loaded_at.isoformat(), stages_done=[], unfinished=True)

    stages = {
        "erp": lambda: reload_erp(spark, erp_folder, sources_path),
        "portal": lambda: load_portal_files(
            read_folder(spark, portal_folder), sources_path, rules
        ),
        "model": lambda: _build_and_audit(
            Store(spark, sources_path), output, loaded_at, rules
        ),
    }
    for name, run_stage in stages.items():
        if name not in journal.progress["stages_done"]:
            run_stage()
            journal.commit(stages_done=[*journal.progress["stages_done"], name])

    plan = export_action_plan(
        Store(spark, f"{output}/star")["fact_opportunities"], f"{output}/action_plan"
    )
    journal.commit(unfinished=False)
    return plan


def _build_and_audit(
    sources: Store, output: str, loaded_at: datetime, rules: Rules
) -> None:
    spark = sources.spark
    model = BusinessModel(sources, rules)
    model.survey_movements()
    log.info("the star and the audit both count back from %s", model.as_of)
    totals = compute_movement_totals(model)
    model.reuse_activity(totals.per_customer)
    run_concurrently(
        spark,
        lambda: refresh_star(spark, model, f"{output}/star", loaded_at),
        lambda: write_audit_report(model, f"{output}/audit", loaded_at.date(), totals),
    )
