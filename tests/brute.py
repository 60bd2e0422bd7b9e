"""Plain-Python versions of the order-dependent jobs, row by row, for testing.

Tables are read with pyarrow, which keeps stored order.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from souk.functions.text import NO_COMMENT, OTHER, REVIEW_RULES
from souk.sources.tables import table_path

FMT = "%Y-%m-%d %H:%M:%S"
TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(table_path(root, name)).to_pylist()


def us(a: dt.datetime, b: dt.datetime) -> int:
    d = b - a
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def trunc_div(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


def mean_us(values: list[int]):
    return trunc_div(sum(values), len(values)) if values else None


def repaired(root: str) -> list[dict]:
    orders = []
    for r in rows(root, "purchases"):
        o = dict(r)
        for c in TIMES:
            o[c] = None if r[c] is None else dt.datetime.strptime(r[c], FMT)
        orders.append(o)
    a_mean = mean_us(
        [us(o["order_purchase_timestamp"], o["order_approved_at"]) for o in orders
         if o["order_purchase_timestamp"] and o["order_approved_at"]]
    )
    c_mean = mean_us(
        [us(o["order_approved_at"], o["order_delivered_carrier_date"]) for o in orders
         if o["order_approved_at"] and o["order_delivered_carrier_date"]]
    )
    city, state = {}, {}
    for b in rows(root, "buyers"):
        if b["customer_id"] is not None and b["customer_id"] not in city:
            city[b["customer_id"]] = b["customer_city"]
            state[b["customer_id"]] = b["customer_state"]
    for o in orders:
        d = o["order_approved_at"]
        o["diff"] = None if d is None else us(o["order_purchase_timestamp"], d)
        delivered = o["order_status"] == "delivered"
        o["approved_imputed"] = o["carrier_imputed"] = o["delivery_imputed"] = False
        if delivered and o["order_approved_at"] is None and a_mean is not None:
            o["order_approved_at"] = o["order_purchase_timestamp"] + dt.timedelta(microseconds=a_mean)
            o["approved_imputed"] = True
        if delivered and o["order_delivered_carrier_date"] is None and c_mean is not None and o["order_approved_at"]:
            o["order_delivered_carrier_date"] = o["order_approved_at"] + dt.timedelta(microseconds=c_mean)
            o["carrier_imputed"] = True
        o["transit"] = None
        if delivered and o["order_delivered_customer_date"] and o["order_delivered_carrier_date"]:
            o["transit"] = us(o["order_delivered_carrier_date"], o["order_delivered_customer_date"])
        o["city"] = city.get(o["customer_id"])
        o["state"] = state.get(o["customer_id"])
    by_city: dict[str, list[int]] = {}
    for o in orders:
        if o["city"] is not None:
            by_city.setdefault(o["city"], [])
            if o["transit"] is not None:
                by_city[o["city"]].append(o["transit"])
    city_mean = {k: mean_us(v) for k, v in by_city.items()}
    for o in orders:
        o["city_mean"] = city_mean.get(o["city"])
        if (
            o["order_status"] == "delivered"
            and o["order_delivered_customer_date"] is None
            and o["order_delivered_carrier_date"] is not None
            and o["city_mean"] is not None
        ):
            o["order_delivered_customer_date"] = o["order_delivered_carrier_date"] + dt.timedelta(
                microseconds=o["city_mean"]
            )
            o["delivery_imputed"] = True
    return orders, by_city, city_mean


def floor_parts(u: int) -> tuple[int, int, int]:
    h = u // 3_600_000_000
    rest = u % 3_600_000_000
    return h, rest // 60_000_000, (u % 60_000_000) // 1_000_000


def clean_orders(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    out = set()
    for o in orders:
        parts = (None, None, None) if o["diff"] is None else floor_parts(o["diff"])
        out.add(
            (o["order_id"], o["customer_id"], o["order_status"], *[o[c] for c in TIMES], o["diff"], *parts, o["transit"])
        )
    return list(out)


def city_delivery_means(root: str) -> list[tuple]:
    _, by_city, city_mean = repaired(root)
    return [(c, len(v), city_mean[c]) for c, v in by_city.items()]


def delivery_delay_by_state(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    seen, per_state = set(), {}
    for o in orders:
        delivered, estimated = o["order_delivered_customer_date"], o["order_estimated_delivery_date"]
        if o["order_status"] != "delivered" or delivered is None or estimated is None:
            continue
        key = (o["order_id"], o["state"], us(estimated, delivered), o["delivery_imputed"])
        if key not in seen:
            seen.add(key)
            per_state.setdefault(o["state"], []).append(key)
    out = []
    for st, keys in per_state.items():
        delays = [k[2] for k in keys]
        late = [d for d in delays if d > 0]
        early = [-d for d in delays if d <= 0]

        def days(values):
            m = mean_us(values)
            return None if m is None else m / 86_400_000_000

        out.append(
            (st, len(keys), len(late), len(early), days(delays), days(late), days(early), sum(1 for k in keys if k[3]))
        )
    return out


def late_delivery_by_seller(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    late = {}
    for o in orders:
        delivered, estimated = o["order_delivered_customer_date"], o["order_estimated_delivery_date"]
        if o["order_status"] == "delivered" and delivered is not None and estimated is not None:
            late[o["order_id"]] = late.get(o["order_id"], False) or delivered > estimated
    per_pair = {}
    for line in {tuple(r.items()) for r in rows(root, "order_lines")}:
        r = dict(line)
        if r["order_id"] in late:
            key = (r["order_id"], r["seller_id"])
            per_pair[key] = per_pair.get(key, 0) + 1
    per_seller = {}
    for (order_id, seller_id), n in per_pair.items():
        s = per_seller.setdefault(seller_id, [0, 0, 0, 0])
        s[0] += 1
        s[1] += late[order_id]
        s[2] += n
        s[3] += n if late[order_id] else 0
    return [(k, a, b, c, d, d / c) for k, (a, b, c, d) in per_seller.items()]


def delivered_orders_left_undated(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    out = set()
    for o in orders:
        if o["order_status"] == "delivered" and o["order_delivered_customer_date"] is None:
            if o["order_delivered_carrier_date"] is None:
                reason = "no_carrier"
            elif o["city"] is None:
                reason = "no_city"
            else:
                reason = "city_without_transit"
            out.add((o["order_id"], reason))
    return list(out)


def imputed_milestones(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    return list(
        {
            (o["order_id"], o["approved_imputed"], o["carrier_imputed"], o["delivery_imputed"])
            for o in orders
            if o["approved_imputed"] or o["carrier_imputed"] or o["delivery_imputed"]
        }
    )


def fill_sentinel(root: str) -> list[tuple]:
    placeholder = dt.datetime(1999, 1, 1)
    return list({(r[0], *[placeholder if v is None else v for v in r[3:8]]) for r in clean_orders(root)})


def clean_payments(root: str) -> list[tuple]:
    seen, out = set(), []
    for r in rows(root, "payments"):
        if r["order_id"] not in seen:
            seen.add(r["order_id"])
            out.append(tuple(r.values()))
    return out


def payments_dropped(root: str) -> list[tuple]:
    groups: dict = {}
    for r in rows(root, "payments"):
        groups.setdefault(r["order_id"], []).append(r["payment_value"])
    out = []
    for k, values in groups.items():
        if len(values) > 1:
            present = [v for v in values if v is not None]
            total = sum(present) if present else None
            kept = values[0]
            dropped = None if total is None or kept is None else total - kept
            out.append((k, len(values), total, kept, dropped))
    return out


def label(text) -> str:
    if not isinstance(text, str) or text.strip().lower() == "no comment" or text.strip() == "":
        return NO_COMMENT
    lowered = text.lower()
    for name, words in REVIEW_RULES:
        if any(w in lowered for w in words):
            return name
    return OTHER


def clean_reviews(root: str) -> list[tuple]:
    seen, out = set(), []
    for r in rows(root, "reviews"):
        message = r["review_comment_message"] if r["review_comment_message"] is not None else NO_COMMENT
        row = (*[r[c] for c in ("review_id", "order_id", "review_score", "review_comment_title")], message,
               r["review_creation_date"], r["review_answer_timestamp"], label(message))
        key = row[1:]
        if key not in seen:
            seen.add(key)
            out.append(row)
    return out


def review_delay_by_class(root: str) -> list[tuple]:
    orders, _, _ = repaired(root)
    per_order = {}
    for o in orders:
        delivered, estimated = o["order_delivered_customer_date"], o["order_estimated_delivery_date"]
        if o["order_status"] == "delivered" and delivered is not None:
            at, late = per_order.get(o["order_id"], (delivered, None))
            is_late = None if estimated is None else delivered > estimated
            late = is_late if late is None else (late or bool(is_late))
            per_order[o["order_id"]] = (max(at, delivered), late)
    per_class = {}
    for r in clean_reviews(root):
        if r[1] in per_order:
            at, late = per_order[r[1]]
            after = us(at, dt.datetime.strptime(r[5], FMT))
            per_class.setdefault(r[7], []).append((after, late))
    out = []
    for name, v in per_class.items():
        n_late = sum(1 for _, late in v if late)
        out.append((name, len(v), n_late, n_late / len(v), mean_us([a for a, _ in v]) / 3_600_000_000,
                    sum(1 for a, _ in v if a < 0)))
    return out


def row_ordinals(root: str) -> list[tuple]:
    return [(i, r["order_id"]) for i, r in enumerate(rows(root, "purchases"))]


def distinct_statuses(root: str) -> list[tuple]:
    first: dict = {}
    for i, r in enumerate(rows(root, "purchases")):
        first.setdefault(r["order_status"], i)
    return list(first.items())


def head_rows(root: str, n: int = 3) -> list[tuple]:
    return [(i, *r.values()) for i, r in enumerate(rows(root, "order_lines")[:n])]
