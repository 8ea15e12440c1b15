"""A synthetic dataset of eleven orders, small enough to compute expected results by hand."""

# Order ID, buyer ID, status, purchase time, stages reached (A = approved, C = handed to carrier,
# D = delivered), payments, and items as (product ID, price, freight).
ORDERS = [
    (
        "o01",
        "u1",
        "delivered",
        "2017-12-31 23:00:00",
        "ACD",
        [60, 50],
        [("p1", 45, 10)] * 2,
    ),
    ("o02", "u1", "delivered", "2018-01-01 05:00:00", "ACD", [55], [("p1", 50, 5)]),
    ("o03", "u1", "delivered", "2018-03-05 17:00:00", "ACD", [220], [("p1", 200, 20)]),
    ("o04", "u2", "delivered", "2018-01-10 10:00:00", "CD", [44], [("p2", 40, 4)]),
    ("o05", "u2", "canceled", "2018-01-10 10:00:00", "A", [56], [("p2", 50, 6)]),
    ("o06", "u3", "shipped", "2018-01-15 09:00:00", "AC", [100], [("p3", 0, 0)]),
    ("o07", "u4", "unavailable", "2018-01-20 18:00:00", "A", [30], [("p1", 27, 3)]),
    ("o08", "u4", "delivered", "2018-02-20 00:00:00", "ACD", [85], [("p3", 80, 5)]),
    ("o09", "u5", None, "2018-02-05 08:00:00", "A", [25], [("p2", 20, 5)]),
    ("o10", "u6", "created", None, "", [10], [("p3", 9, 1)]),
    ("o11", "u7", "delivered", "2018-03-01 12:00:00", "ACD", [], [("p2", 70, None)]),
]


def tables() -> dict[str, list]:
    """Return each table's rows in new lists that tests can safely mutate."""
    rows = {
        "customers": [("without-order", "u8", "01037")],
        "sellers": [("s1",)],
        "products": [("p1", "beleza"), ("p2", "jogos"), ("p3",)],
        "category_translation": [("beleza", "beauty")],
        "geolocation": [],
        "shop_orders": [],
        "order_items": [],
        "payments": [],
        "reviews": [],
    }
    for order_id, buyer_id, status, purchased_at, stages, payments, items in ORDERS:
        stage_times = [
            "2018-04-01 00:00:00" if stage in stages else None for stage in "ACD"
        ]
        rows["customers"].append((f"c-{order_id}", buyer_id))
        rows["shop_orders"].append(
            (order_id, f"c-{order_id}", status, purchased_at, *stage_times)
        )
        for n, amount in enumerate(payments, 1):
            rows["payments"].append((order_id, n, "voucher", 1, amount))
        for n, (product_id, price, freight) in enumerate(items, 1):
            rows["order_items"].append(
                (order_id, n, product_id, "s1", None, price, freight)
            )
    return rows
