"""Builders of small input tables for operator tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, 12, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def payload(customer_id="CUST-001", heart_rate=72, timestamp="2026-01-01T12:00:00+00:00", is_anomaly=False,
            anomaly_type=None, **extra) -> bytes:
    body = {"customer_id": customer_id, "heart_rate": heart_rate, "timestamp": timestamp,
            "is_anomaly": is_anomaly, "anomaly_type": anomaly_type}
    body.update(extra)
    return json.dumps(body).encode()


def messages(spark, values, arrived=None, partition=0, keys=None):
    """Landed messages with offsets 0..n-1 in one partition."""
    rows = []
    for i, v in enumerate(values):
        when = arrived[i] if arrived is not None else at(i)
        key = keys[i] if keys is not None else b"CUST-001"
        rows.append((key, v, "vitals.readings", partition, i, when))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "arrived_at timestamp")
