"""Evaluate alarms against the incidents logged by operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import (
    BUCKET_DURATION,
    timestamp_ntz_literal,
    seconds_between,
)
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.registry import members

ANY_KIND = "any"
INCIDENT_KINDS = ("outage", "slump", "rush", ANY_KIND)


def resolve_group_incidents(incident_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct incidents per group, logged for the group or for one of its clients.

    Entries that have no start time, or that end before they start, are dropped.
    """
    valid_entries = incident_log.where(
        F.coalesce("ended_at", "started_at") >= F.col("started_at")
    )
    client_incidents = join_dimension(
        valid_entries.drop("series_id"), members(registry), "client"
    )
    group_incidents = valid_entries.unionByName(client_incidents).dropna(
        subset="series_id"
    )
    return group_incidents.select(
        "series_id", "kind", "started_at", "ended_at"
    ).distinct()


def compute_detection_scores(
    alarms: DataFrame, incidents: DataFrame, alarm_names: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and mean delay per ``alarm`` in ``alarm_names`` and incident kind.

    An alarm matches an incident in its group if ``raised_at`` is after the incident's start and
    less than one bucket after its end. To avoid a range join, alarms and incidents are unioned into
    one timeline per group: an alarm is a true positive if it precedes the running maximum of the
    match deadlines, and an incident is detected if the next alarm precedes its deadline.
    """
    deadline = F.coalesce(
        F.col("ended_at") + F.lit(BUCKET_DURATION), timestamp_ntz_literal(datetime.max)
    ).alias("until")
    incident_events = incidents.select(
        "series_id", F.col("started_at").alias("time"), "kind", deadline
    )
    alarm_events = alarms.select("series_id", F.col("raised_at").alias("time"), "alarm")
    event_time = F.col("time")
    is_incident = F.col("alarm").isNull()
    asc_window = Window.partitionBy("series_id").orderBy(event_time, is_incident)
    desc_window = Window.partitionBy("series_id").orderBy(
        event_time.desc(), is_incident.desc()
    )

    def matches_kind(kind: str) -> Column:
        return is_incident if kind == ANY_KIND else F.col("kind") == kind

    max_deadlines = [
        F.max(F.when(matches_kind(kind), F.col("until"))).over(asc_window)
        for kind in INCIDENT_KINDS
    ]
    next_alarm_times = [
        F.min(F.when(F.col("alarm") == name, event_time)).over(desc_window)
        for name in alarm_names
    ]
    events = alarm_events.unionByName(
        incident_events, allowMissingColumns=True
    ).withColumns(
        {"reach": F.array(*max_deadlines), "upcoming": F.array(*next_alarm_times)}
    )

    def build_metrics_struct(name: str, kind: str) -> Column:
        matches_alarm = F.col("alarm") == name
        next_alarm_time = F.col("upcoming")[alarm_names.index(name)]
        is_detected = matches_kind(kind) & (next_alarm_time < F.col("until"))
        return F.struct(
            F.lit(name).alias("alarm"),
            F.lit(kind).alias("incident_kind"),
            F.count_if(matches_alarm).alias("n_alarms"),
            F.count_if(
                matches_alarm
                & (event_time < F.col("reach")[INCIDENT_KINDS.index(kind)])
            ).alias("n_true"),
            F.count_if(matches_kind(kind)).alias("n_incidents"),
            F.count_if(is_detected).alias("n_detected"),
            F.avg(
                F.when(is_detected, seconds_between(event_time, next_alarm_time))
            ).alias("mean_delay_seconds"),
        )

    metric_structs = F.array(
        *[
            build_metrics_struct(name, kind)
            for name in alarm_names
            for kind in INCIDENT_KINDS
        ]
    )
    metrics = events.agg(metric_structs.alias("counts")).select(F.inline("counts"))
    return metrics.select(
        *metrics.columns[:-1],
        F.try_divide("n_true", "n_alarms").alias("precision"),
        F.try_divide("n_detected", "n_incidents").alias("recall"),
        "mean_delay_seconds",
    )
