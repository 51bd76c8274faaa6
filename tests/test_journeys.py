"""Orders, carts and trend episodes against plain Python over the same decoded events."""

from collections import defaultdict

from storepulse.plans import alerts, journeys


def test_orders_and_carts(spark, small_dir):
    fields = ("order_id", "shipping_status", "user_id", "session_id", "product_id")
    events = journeys._timed_events(spark, small_dir, *fields).collect()
    orders, carts, bought = defaultdict(lambda: [None, None, None]), {}, set()
    for e in events:
        status = e.shipping_status
        if e.order_id is not None and e.event_type == "purchase":
            own = orders[e.order_id]
            own[0] = min(own[0] or e.event_time, e.event_time)
        if e.order_id is not None and e.event_type == "shipment_update" and status is not None:
            own = orders[e.order_id]
            own[1] = max(own[1] or (e.event_time, status), (e.event_time, status))
            if status == "delivered":
                own[2] = min(own[2] or e.event_time, e.event_time)
        key = (e.user_id, e.session_id, e.product_id)
        if None not in key and e.event_type == "add_to_cart":
            first, last = carts.get(key, (e.event_time, e.event_time))
            carts[key] = (min(first, e.event_time), max(last, e.event_time))
        if e.event_type == "purchase":
            bought.add(key)
    got = {r.order_id: [r.purchased_at, r.status and (r.status_time, r.status), r.delivered_at] for r in journeys.track_orders(spark, small_dir).collect()}
    assert got == dict(orders) and got
    left = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.abandoned_carts(spark, small_dir).collect()}
    assert left == {k: v for k, v in carts.items() if k not in bought} and left


def test_episodes_hold_every_alert_once(spark, small_dir):
    ends = defaultdict(list)
    for row in alerts.upsert_alerts(spark, small_dir).collect():
        product, _, end = row.row_key.rpartition("-")
        ends[product].append(int(end))
    expected = []
    for product, own in ends.items():
        episode = []
        for end in sorted(own):
            if episode and end - episode[-1] >= 20_000:
                expected.append((product, episode[-1], len(episode)))
                episode = []
            episode.append(end)
        expected.append((product, episode[-1], len(episode)))
    got = [(r.product_id, round(r.ended.timestamp() * 1000), r.alerts) for r in journeys.trend_episodes(spark, small_dir).collect()]
    assert sorted(got) == sorted(expected)
