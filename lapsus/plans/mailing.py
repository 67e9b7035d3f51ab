"""The whole mailing: sign-ups are taken in as they arrive, and every run reminds old and new subscribers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.operators import campaign
from lapsus.plans.campaign import check_by_length, for_each, run_series
from lapsus.plans.signups import append_signups
from lapsus.sources.tables import new_work_dir, read_table, write_snapshot


def mailing_with_signups(
    spark: SparkSession,
    data_dir: str,
    verifier: Callable[[str], bool | None] = check_by_length,
    out_dir: str | None = None,
    until_as_of: int | None = None,
) -> DataFrame:
    """Outcomes of every run over the subscribers and the sign-ups accepted up to its clock.

    New subscribers have a NULL ``id`` here, and their sign-up row instead. ``verifier`` is called once for each
    unchecked address in a run, in lower case, until it answers. Each call takes in all sign-ups (``signups``,
    with the rejected batches) and then replays the runs up to ``until_as_of`` that no earlier call with the
    same ``out_dir`` has finished; their outcomes, outbox, audit events and subscriber table lie below
    ``<out_dir>/passes``, and the spend of all runs below ``<out_dir>/spend``.
    """
    work, call = out_dir or new_work_dir(spark, "mailing_with_signups"), uuid.uuid4().hex
    new = append_signups(spark, data_dir, os.path.join(work, "signups", call))
    arrived = read_table(spark, data_dir, "signups").select("batch_id", "line_no", "received_at")
    joined = new.join(arrived, ["batch_id", "line_no"])
    series = run_series(spark, data_dir, work, until_as_of, joined, for_each(verifier))
    write_snapshot(campaign.spend(series.outcomes, series.runs), os.path.join(work, "spend", call))
    rows = series.outcomes.join(new.select("id", "batch_id", "line_no"), "id", "left")
    old = F.when(F.col("batch_id").isNull(), F.col("id"))
    return rows.select("run_id", old.alias("id"), "batch_id", "line_no", "email", "lead_days", "charged", "verdict", "outcome")
