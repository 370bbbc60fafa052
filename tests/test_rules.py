"""Hand-computed edge cases of the billing, prepaid and collections rules."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from meterbill.functions.columns import hour10_start, money_text, stripped_decimal_text
from meterbill.functions.periods import billing_period, daily_slice_starts, zone_suffix
from meterbill.operators import dunning, lifecycle
from meterbill.sources import responses
from meterbill.sources.tables import SCHEMAS


def test_default_period_utc():
    p = billing_period(datetime(2024, 2, 1, 1, 0))
    assert (p.from_utc, p.till_utc) == (datetime(2024, 1, 1, 0, 30), datetime(2024, 2, 1, 0, 30))


def test_period_in_kolkata_replaces_minute():
    p = billing_period(datetime(2024, 2, 1, 1, 0), "Asia/Kolkata")
    assert (p.from_utc, p.till_utc) == (datetime(2023, 12, 31, 18, 30), datetime(2024, 1, 31, 18, 30))


def test_period_across_summer_time():
    p = billing_period(datetime(2024, 4, 2), "Europe/London", since="2024-03-01 00:00")
    assert (p.from_utc, p.till_utc) == (datetime(2024, 3, 1, 0, 30), datetime(2024, 3, 31, 23, 30))


def test_since_only_is_explicit():
    p = billing_period(datetime(2024, 2, 1, 1, 0), since="2024-01-10 00:00")
    assert p.explicit and (p.from_utc, p.till_utc) == (datetime(2024, 1, 10, 0, 30), datetime(2024, 2, 1, 0, 30))


def test_zone_suffix():
    assert zone_suffix("UTC", datetime(2024, 2, 1)) == "UTC"
    assert zone_suffix("Asia/Kolkata", datetime(2024, 2, 1)) == "UTC+5.5"
    assert zone_suffix("America/New_York", datetime(2024, 2, 1)) == "UTC-5"


def test_daily_slices_floor_to_midnight():
    starts = daily_slice_starts("2024-01-30 12:00", "2024-01-31 23:00")
    assert starts == [datetime(2024, 1, 30, 0, 30)]


def _responses(spark, bodies, kind="user_stat"):
    rows = [
        (i, i, 1, 7, kind, 5, datetime(2024, 1, 15, 10, 10), datetime(2024, 1, 15, 11, 10), 1, 200,
         datetime(2024, 1, 15, 11, 12), b)
        for i, b in enumerate(bodies, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def test_effective_cost_rules(spark):
    # Made-up provider payloads for the test.
    bodies = [
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost":100,"total_cost_with_discount":90}}',
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost":100}}',
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost":100,"total_cost_with_discount":null}}',
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost_with_discount":90}}',
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost":"1.123456789012"}}',
        '{"user_stat":{"stat_time":"2024-01-15T10:10:00Z","total_cost":1',
        '{"error":"denied"}',
    ]
    u = responses.user_stats(responses.typed_attempts(_responses(spark, bodies)))
    got = {r.request_id: r.effective_cost for r in u.samples.collect()}
    assert got == {1: Decimal(90), 2: Decimal(100), 3: Decimal(0), 4: Decimal(0), 5: Decimal("1.123456789012")}
    assert sorted(r.request_id for r in u.rejected.collect()) == [6, 7]


def test_metric_order_and_user_stat_example(spark):
    body = ('{"user_stat": {"user_id": 7, "currency_code": "USD", "stat_time": "2024-01-15T10:00:00Z",'
            ' "vm_cost": 80, "backup_cost": 0, "template_cost": 20, "user_resources_cost": 20,'
            ' "total_cost": 100, "total_cost_with_discount": 90,'
            ' "vm_stats": [{"virtual_machine_id": 71, "total_cost": 80, "total_cost_with_discount": 70}]}}')
    u = responses.user_stats(responses.typed_attempts(_responses(spark, [body])))
    m = [(r.metric, r.pos) for r in u.metrics.orderBy("pos").collect()]
    assert m == [("vm_cost", 0), ("backup_cost", 1), ("template_cost", 2), ("user_resources_cost", 3),
                 ("total_cost", 4), ("total_cost_with_discount", 5)]
    vm = u.vm_costs.collect()
    assert [(r.vm_id, r.effective_cost) for r in vm] == [(71, Decimal(70))]


def test_array_payloads(spark):
    vdc = responses.vdc_stats(responses.typed_attempts(_responses(
        spark, ['[]', '[{"cost": 1.25}, {"stat_time": "2024-01-15T10:30:00Z"}]', '{"a": 1}'], "vdc_stat")))
    assert sorted((r.request_id, r.pos, r.cost) for r in vdc.rows.collect()) == [
        (2, 0, Decimal("1.25")), (2, 1, Decimal(0))]
    assert [r.request_id for r in vdc.rejected.collect()] == [3]
    assert sorted((r.request_id, r.n) for r in vdc.accepted.collect()) == [(1, 0), (2, 2)]


def test_hour_windows_start_at_minute_ten(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 10, 9, 59),), (datetime(2024, 1, 1, 10, 10),)], "ts timestamp")
    got = [r.w for r in df.select(hour10_start("ts").alias("w")).collect()]
    assert got == [datetime(2024, 1, 1, 9, 10), datetime(2024, 1, 1, 10, 10)]


def test_money_and_decimal_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.885"), "$"), (Decimal("-1234.5"), "€"), (Decimal("0"), None)],
                               "a decimal(20,3), p string")
    got = [r.t for r in df.select(money_text(F.round("a", 2), "p").alias("t")).collect()]
    assert got == ["$1 234 567,89", "€-1 234,50", "0,00"]
    d = spark.createDataFrame([(Decimal("125.00000000000000000"),), (Decimal("0.1234567890125"),), (Decimal("100"),)],
                              "a decimal(38,17)")
    assert [r.t for r in d.select(stripped_decimal_text("a").alias("t")).collect()] == ["125", "0.123456789013", "100"]


def _billing(spark, status="Active", override=0, until=None, due=date(2024, 1, 1)):
    invoices = spark.createDataFrame([(1, 9, None, due, due, None, "Unpaid", Decimal(1), Decimal(0), Decimal(1), "x")],
                                     SCHEMAS["invoices"])
    items = spark.createDataFrame([(1, 1, 9, "cloud", 50, "d", Decimal(1), 0, due)], SCHEMAS["invoice_items"])
    services = spark.createDataFrame([(50, 9, 3, 1, status, "x", "", "m", date(2023, 12, 1), "2024-01-01", override,
                                       until, None)], SCHEMAS["services"])
    products = spark.createDataFrame([(3, "p", "cloud", 1, "1", "postpaid", "7", "30", "0", "14", "1", None)],
                                     SCHEMAS["products"])
    return invoices, items, services, products


def test_suspend_is_strictly_after_grace(spark):
    inv, items, svc, prod = _billing(spark)
    assert dunning.services_to_suspend(inv, items, svc, prod, datetime(2024, 1, 8, 0, 0, 0)).count() == 0
    assert dunning.services_to_suspend(inv, items, svc, prod, datetime(2024, 1, 8, 0, 0, 1)).count() == 1
    assert dunning.services_to_suspend(inv, items, svc, prod, datetime(2024, 1, 9), enabled=False).count() == 0


def test_override_protects_until_its_end(spark):
    as_of = datetime(2024, 2, 1, 12, 0)
    for until, expected in [("0000-00-00", 0), ("2024-01-31", 1), ("2024-02-02", 0), (None, 0)]:
        inv, items, svc, prod = _billing(spark, override=1, until=until)
        assert dunning.services_to_suspend(inv, items, svc, prod, as_of).count() == expected, until


def test_daily_run_suspends_then_terminates(spark):
    inv, items, svc, prod = _billing(spark)
    links = spark.createDataFrame([(1, 50, 9, 5, 1, "postpaid", False)], SCHEMAS["links"])
    c = dunning.daily_collections(inv, items, svc, prod, links, datetime(2024, 1, 21, 12, 0))
    assert sorted((r.step, r.action) for r in c.collect()) == [(1, "suspend"), (2, "terminate")]


def test_provisioning_plan_by_api_version(spark):
    services = spark.createDataFrame(
        [(s, 9, 3, srv, "Pending ", "x", "", "m", date(2024, 1, 1), "0000-00-00", 0, None, " Acme ")
         for s, srv in [(1, 1), (2, 2)]], SCHEMAS["services"])
    products = spark.createDataFrame([(3, "p", "cloud", 1, "1", "postpaid", "7", "30", "0", "14", "2", None)],
                                     SCHEMAS["products"])
    clients = spark.createDataFrame([(9, "A", "B", None, "a@b.example", "US", None, 1, "", "en", Decimal(0), "Active",
                                      datetime(2020, 1, 1))], SCHEMAS["host_clients"])
    servers = spark.createDataFrame([(1, "a", "cloud", "on", "", "h", 0, "6.1", [1]),
                                     (2, "b", "cloud", "on", "", "h", 0, "6.2", [1])], SCHEMAS["servers"])
    settings = spark.createDataFrame(
        [(3, srv, 2, "postpaid", 3, 5, None, [8, 9], [2], "UTC", "en", 0, 7, 14) for srv in (1, 2)],
        "product_id bigint, server_id bigint, organization_type int, billing_type string, hypervisor_id bigint, "
        "default_plan_id bigint, user_group_id bigint, group_plan_ids array<bigint>, role_ids array<bigint>, "
        "time_zone string, locale string, due_days int, suspend_days int, terminate_days int")
    plan = {r.service_id: r for r in lifecycle.provisioning_plan(services, products, clients, servers, settings).collect()}
    assert (plan[1].plan_id, plan[2].plan_id) == (8, 5)
    assert plan[1].creates == plan[2].creates == "organization" and plan[1].org_name == "Acme"


def test_link_changes(spark):
    links = spark.createDataFrame([(1, 10, 9, 100, 1, "postpaid", False), (2, 11, 9, 101, 1, "prepaid", False)],
                                  SCHEMAS["links"])
    objects = spark.createDataFrame(
        [(1, "user", u, 5, "u", 0, datetime(2024, 1, 1)) for u in (100, 101, 102)], SCHEMAS["cloud_objects"])
    changes = spark.createDataFrame(
        [(1, "insert", 3, 12, 9, 102, 1, "postpaid", False),   # new link, known user
         (2, "insert", 4, 13, 9, 999, 1, "postpaid", False),   # unknown provider user
         (3, "update", 2, 11, 9, 100, 1, "prepaid", False),    # would duplicate link 1's user
         (4, "delete", 1, 10, 9, 100, 1, "postpaid", False),   # removed service
         (5, "update", 2, 11, 9, 100, 1, "prepaid", False)],   # now allowed: link 1 is gone
        "change_id bigint, op string, link_id bigint, service_id bigint, client_id bigint, cloud_user_id bigint, "
        "server_id bigint, billing_type string, is_trial boolean")
    out, rejects = lifecycle.apply_link_changes(links, changes, objects)
    assert sorted((r.link_id, r.cloud_user_id) for r in out.collect()) == [(2, 100), (3, 102)]
    assert [(r.link_id, r.reason) for r in rejects.collect()] == [(4, "unknown_provider_user")]
    clash = changes.where("change_id IN (1, 3)")
    out2, rejects2 = lifecycle.apply_link_changes(links, clash, objects)
    assert sorted((r.link_id, r.cloud_user_id) for r in out2.collect()) == [(1, 100), (2, 101), (3, 102)]
    assert [(r.link_id, r.reason) for r in rejects2.collect()] == [(2, "duplicate_provider_user")]


def test_unpaid_invoice_blocks_unsuspension(spark):
    # One invoice paid, another unpaid but not yet due: the service stays suspended.
    matches = spark.createDataFrame([(1, 9, 50, 1, 5, "Suspended", Decimal(1), Decimal(1))],
                                    "invoice_id bigint, client_id bigint, service_id bigint, server_id bigint, "
                                    "cloud_user_id bigint, service_status string, subtotal decimal(18,2), total decimal(18,2)")
    invoices = spark.createDataFrame(
        [(1, 9, None, date(2024, 1, 1), date(2024, 1, 1), datetime(2024, 2, 2), "Paid", Decimal(1), Decimal(0), Decimal(1), "x"),
         (2, 9, None, date(2024, 2, 1), date(2024, 12, 1), None, "unpaid ", Decimal(1), Decimal(0), Decimal(1), "x")],
        SCHEMAS["invoices"])
    items = spark.createDataFrame([(1, 1, 9, "cloud", 50, "d", Decimal(1), 0, date(2024, 1, 1)),
                                   (2, 2, 9, "Addon", 50, "d", Decimal(1), 0, date(2024, 12, 1))], SCHEMAS["invoice_items"])
    assert dunning.services_to_unsuspend(matches, invoices, items).count() == 0
    assert dunning.services_to_unsuspend(matches, invoices, items.where("item_id = 1")).count() == 1


def test_first_bill_of_the_month_counts(spark):
    from meterbill.operators.costs import first_bills

    rows = spark.createDataFrame([(7, 0, 1, 40, 2024, 1, Decimal(10)), (7, 1, 1, 40, 2024, 1, Decimal(20)),
                                  (8, 0, 1, 40, 2024, 1, Decimal(30))],
                                 "request_id bigint, pos int, server_id bigint, group_id bigint, year int, month int, "
                                 "cost decimal(20,12)")
    assert [r.cost for r in first_bills(rows, 2024, 1).collect()] == [Decimal(10)]


def test_vdc_scan_floors_till_to_midnight(spark):
    from meterbill.operators.costs import org_vdc_costs

    objects = spark.createDataFrame([(1, "vdc", 3, 2, "v", 0, datetime(2024, 1, 1))], SCHEMAS["cloud_objects"])
    rows = spark.createDataFrame(
        [(1, 0, 1, 3, datetime(2024, 1, 30, 0, 30), datetime(2024, 1, 31, 0, 30), datetime(2024, 1, 30, 12), Decimal(1)),
         (2, 0, 1, 3, datetime(2024, 1, 31, 0, 30), datetime(2024, 2, 1, 0, 30), datetime(2024, 1, 31, 12), Decimal(5))],
        "request_id bigint, pos int, server_id bigint, vdc_id bigint, period_start timestamp, period_end timestamp, "
        "stat_time timestamp, cost decimal(20,12)")
    got = {r.vdc_id: r.cost for r in org_vdc_costs(rows, objects, "2024-01-30 00:00", "2024-01-31 23:00").collect()}
    assert got == {3: Decimal(1), None: Decimal(1)}


def test_teardown_refusals_have_no_steps(spark):
    # Made-up provider objects and services for the test.
    cmds = spark.createDataFrame(
        [(s, "terminate", 1, u, "command", None, 100 + s) for s, u in [(1, 11), (2, 12), (3, 13), (4, 14)]],
        "service_id bigint, action string, server_id bigint, cloud_user_id bigint, status string, reason string, link_id bigint")
    services = spark.createDataFrame(
        [(s, 9, 3, 1, "Suspended", "x", "", "m", date(2024, 1, 1), "0000-00-00", 0, None, name)
         for s, name in [(1, "  "), (2, "Wrong"), (3, "Acme"), (4, "Solo")]], SCHEMAS["services"])
    products = spark.createDataFrame([(3, "p", "cloud", 1, "1", "postpaid", "7", "30", "0", "14", "2", None)],
                                     SCHEMAS["products"])
    servers = spark.createDataFrame([(1, "a", "cloud", "on", "", "h", 0, "6.2", [1])], SCHEMAS["servers"])
    objs = [(1, "user", u, g, "u", 0, datetime(2024, 1, 1)) for u, g in [(11, 21), (12, 22), (13, 23), (14, 24)]]
    objs += [(1, "group", g, None, label, 0, datetime(2024, 1, 1))
             for g, label in [(21, "X"), (22, "Right"), (23, "Acme"), (24, "Solo")]]
    objs += [(1, "organization", 31, 23, "o", 0, datetime(2024, 1, 1)), (1, "organization", 32, 23, "o", 1, datetime(2024, 1, 1)),
             (1, "organization", 33, 24, "o", 0, datetime(2024, 1, 1)), (1, "vdc", 41, 33, "v", 0, datetime(2024, 1, 1)),
             (1, "network", 51, 41, "n", 0, datetime(2024, 1, 1))]
    objects = spark.createDataFrame(objs, SCHEMAS["cloud_objects"])
    v = lifecycle.teardown_validation(cmds, services, products, objects, servers)
    assert {r.service_id: r.verdict for r in v.collect()} == {1: "blank_name", 2: "label_mismatch", 3: "org_count", 4: "ok"}
    steps = lifecycle.teardown_steps(v, objects).collect()
    assert {r.service_id for r in steps} == {4}
    assert sorted((r.step, r.kind, r.resource_id) for r in steps) == [
        (1, "network", 51), (6, "user", 14), (7, "vdc", 41), (8, "link", 104), (9, "organization", 33), (10, "group", 24)]
