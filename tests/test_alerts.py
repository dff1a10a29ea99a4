"""Alert holds: spike bursts against a brute-force count, interval and sampled episodes."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pulsekit.operators import alerts
from pulsekit.operators.alerts import group_timeline
from pulsekit.plans import alerting

from .helpers import UTC

SEC = 1_000_000


def test_spike_bursts_match_brute_force(spark):
    rnd = random.Random(3)
    times = sorted({rnd.randrange(0, 7200) for _ in range(120)})
    base = dt.datetime(2026, 1, 1, 0, 50, tzinfo=UTC)
    rows = [("CUST-001", "up", base + dt.timedelta(seconds=t)) for t in times]
    df = spark.createDataFrame(rows, "customer_id string, direction string, at timestamp")
    got = sorted((r._a, r._b) for r in alerting.spike_bursts(df).collect())
    t0 = int(base.timestamp() * SEC)
    want = []
    for i, t in enumerate(times):
        inside = [u for u in times[: i + 1] if u > t - 300]
        if len(inside) >= 4:
            want.append((t0 + t * SEC - 1, t0 + (inside[-4] + 300) * SEC))
    assert got == sorted(want)


def test_interval_episodes_on_the_grid(spark):
    # Condition holds from 100 s to 200 s; evaluations every 15 s; hold 60 s.
    rows = [("A", "x", 100 * SEC, 200 * SEC, 60 * SEC, "warning"),
            ("B", "x", 100 * SEC, 140 * SEC, 60 * SEC, "warning"),
            ("C", "x", 100 * SEC, None, 60 * SEC, "critical")]
    df = spark.createDataFrame(rows, "alert_name string, subject string, _a long, _b long, _hold long, severity string")
    got = {r.alert_name: r for r in alerts.interval_episodes(df, F.lit(400 * SEC)).collect()}
    assert set(got) == {"A", "C"}
    assert int(got["A"].started_at.timestamp()) == 105 and int(got["A"].resolved_at.timestamp()) == 210
    assert int(got["A"].fired_at.timestamp()) == 165
    assert got["C"].resolved_at is None


def test_sampled_episode_needs_full_hold(spark):
    rows = [("R", "s", t * SEC, on, 60 * SEC, "critical") for t, on in
            [(0, False), (15, True), (30, True), (45, True), (60, True), (75, False), (90, True), (105, True)]]
    df = spark.createDataFrame(rows, "alert_name string, subject string, _t long, _on boolean, _hold long, severity string")
    got = alerts.sampled_episodes(df).collect()
    assert len(got) == 1 and int(got[0].started_at.timestamp()) == 15 and int(got[0].resolved_at.timestamp()) == 75


def test_notification_routing(spark):
    base = dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)
    rows = [("DatabaseDown", "db:1", base, base + dt.timedelta(minutes=1), base + dt.timedelta(hours=2, minutes=7),
             "critical"),
            ("DQValidityLow", "svc:1", base, base + dt.timedelta(minutes=5), None, "warning")]
    eps = spark.createDataFrame(rows, "alert_name string, subject string, started_at timestamp, fired_at timestamp, "
                                      "resolved_at timestamp, severity string")
    out = alerts.notifications(eps, F.lit(base + dt.timedelta(hours=9)))
    got = {}
    for r in out.collect():
        got.setdefault(r.alert_name, []).append((r.kind, r.receiver, (r.notify_at.replace(tzinfo=UTC) - base)))
    crit = sorted(got["DatabaseDown"], key=lambda x: x[2])
    assert [k for k, _, _ in crit] == ["firing", "repeat", "repeat", "resolved"]
    assert all(rcv == "critical" for _, rcv, _ in crit)
    assert crit[0][2] == dt.timedelta(minutes=1, seconds=10)
    assert crit[1][2] - crit[0][2] == dt.timedelta(hours=1)
    # resolved at 2:07; notices go out on the 5-minute group interval after the first one
    assert crit[-1][2] == dt.timedelta(hours=2, minutes=11, seconds=10)
    warn = sorted(got["DQValidityLow"], key=lambda x: x[2])
    assert [k for k, _, _ in warn] == ["firing", "repeat", "repeat"]
    assert all(rcv == "default" for _, rcv, _ in warn)
    assert warn[0][2] == dt.timedelta(minutes=5, seconds=30)


def timeline(alerts, until=100_000):
    return list(group_timeline(sorted(alerts, key=lambda a: (a[0], a[2])), 30, 14_400, 300, until))


def test_alerts_of_one_group_share_notices():
    # b joins within the wait, c has to wait for the next interval, d is over before anyone hears of it.
    rows = [(0, 1000, "a"), (20, 500, "b"), (40, None, "c"), (350, 400, "d")]
    assert timeline(rows, 15_000) == [
        (30, "firing", ["a", "b"], []), (330, "firing", ["a", "b", "c"], []), (630, "resolved", ["a", "c"], ["b"]),
        (1230, "resolved", ["c"], ["a"])]
    assert timeline([(0, 10, "a"), (100, 140, "a")]) == [(130, "firing", ["a"], []), (430, "resolved", [], ["a"])]


def test_group_timeline_matches_every_tick():
    rnd = random.Random(5)
    for _ in range(200):
        rows = sorted((a, rnd.choice([None, a + rnd.randint(1, 3000)]), str(k)) for k in range(6) for a in [rnd.randint(0, 20_000)])
        want, at, until = [], 0, 40_000
        while at < len(rows) and rows[at][0] + 30 <= until:
            tick, sent, told = rows[at][0] + 30, set(), 0
            first = at
            while tick <= until:
                while at < len(rows) and rows[at][0] <= tick:
                    at += 1
                firing = {r for r in rows[first:at] if r[1] is None or r[1] > tick}
                if firing != sent or firing and tick >= told + 14_400:
                    kind = "firing" if firing - sent else "resolved" if sent - firing else "repeat"
                    want.append((tick, kind, sorted(r[2] for r in firing), sorted(r[2] for r in sent - firing)))
                    told = tick
                sent = firing
                if not firing:
                    break
                tick += 300
            else:
                break
        assert timeline(rows, until) == want


def test_spikes_of_a_device_share_a_notice(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    row = lambda subject, name="HeartbeatSuddenSpike": (name, subject, base, base, base + dt.timedelta(minutes=3), "warning")
    eps = spark.createDataFrame([row("CUST-001/up"), row("CUST-001/down"), row("CUST-002/up"), row("x:1", "DQValidityLow"),
                                 row("y:1", "DQValidityLow")], "alert_name string, subject string, started_at timestamp, "
                                "fired_at timestamp, resolved_at timestamp, severity string")
    got = {(r.alert_name, r.customer_id, r.kind): (r.firing, r.resolved) for r in alerts.notifications(
        eps, F.lit(base + dt.timedelta(hours=1))).collect()}
    assert len(got) == 6 and got["HeartbeatSuddenSpike", "CUST-001", "firing"] == (["CUST-001/down", "CUST-001/up"], [])
    assert got["DQValidityLow", "", "resolved"] == ([], ["x:1", "y:1"])


def test_conditions_end_with_their_window(spark):
    at = lambda s: dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=s)
    letters = spark.createDataFrame([("db", at(k)) for k in range(60)] + [("db", at(90_000))], "reason_kind string, arrived_at timestamp")
    rows = alerts.sampled_episodes(alerting.dead_letter_rules(letters)).collect()
    assert len(rows) == 1 and 3600 <= (rows[0].resolved_at.replace(tzinfo=UTC) - at(0)).total_seconds() <= 3690


def test_groups_of_alerts_are_worked_through_per_partition(spark):
    """Fleets have far more groups than tasks, so a group costs no call of its own."""
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    eps = spark.createDataFrame(
        [("HeartbeatDeviceFailed", f"CUST-{k:03d}", base, base, base + dt.timedelta(minutes=2), "critical") for k in range(20)],
        "alert_name string, subject string, started_at timestamp, fired_at timestamp, resolved_at timestamp, severity string")
    out = alerts.notifications(eps, F.lit(base + dt.timedelta(hours=1)))
    assert "FlatMapGroupsInPandas" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.customer_id, r.kind) for r in out.collect()) == sorted(
        (f"CUST-{k:03d}", kind) for k in range(20) for kind in ("firing", "resolved"))
