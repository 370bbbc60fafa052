"""Replays of past days and hours against plain loops over them."""

import uuid
from datetime import date, datetime, timedelta

import pytest
from meterbill.plans import collections
from meterbill.sources.tables import Tables


def _text(value):
    return (value or "").strip().lower()


def _whole(value):
    return int(value) if value and value.strip().isdigit() else None


def _dunning_by_day(t, first, last):
    """Every day's steps on every service, in turn."""
    products = {p.product_id: p for p in t.products.collect() if p.module == "cloud"}
    services = {s.service_id: s for s in t.services.collect()
                if s.product_id in products and _text(s.status) in ("active", "suspended", "terminated")}
    invoices = {i.invoice_id: i for i in t.invoices.collect()}
    items = {}
    for i in t.invoice_items.collect():
        items.setdefault(i.rel_id, []).append((i.item_type, invoices.get(i.invoice_id)))
    trials = {x.service_id for x in t.links.collect() if x.is_trial}
    status, day, out = dict.fromkeys(services, "Active"), first, []
    while day <= last:
        noon = datetime(day.year, day.month, day.day, 12)

        def is_open(i):
            return i is not None and i.date <= day and (
                _text(i.status) == "unpaid" or _text(i.status) == "paid" and i.date_paid is not None and i.date_paid > noon)

        for number, s in services.items():
            p = products[s.product_id]
            due = [i.due_date for kind, i in items.get(number, ()) if kind == "cloud" and is_open(i)]
            until = None if s.override_until in (None, "0000-00-00") else date.fromisoformat(s.override_until)
            protected = s.override_suspend == 1 and not (until is not None and until <= day)

            def late(days):
                return any(day >= d + timedelta(days=_whole(days) or 0) for d in due)

            def act(action, new):
                out.append((day, number, action, s.client_id))
                status[number] = new

            if status[number] == "Suspended" and not any(is_open(i) for _, i in items.get(number, ())):
                act("unsuspend", "Active")
            if status[number] == "Active" and not protected and late(p.option3):
                act("suspend", "Suspended")
            if status[number] == "Suspended" and late(p.option6):
                act("terminate", "Terminated")
            if status[number] != "Terminated" and number in trials and _whole(p.option4) and day >= s.reg_date + timedelta(days=_whole(p.option4)):
                act("terminate_trial", "Terminated")
        day += timedelta(days=1)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dunning_replay_equals_a_loop_over_days(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = sorted(map(tuple, collections.dunning_replay(spark, path).collect()))
    assert got == _dunning_by_day(Tables(spark, path), collections.REPLAY_FIRST, collections.REPLAY_LAST)
    assert {a for _, _, a, _ in got} >= {"suspend", "unsuspend", "terminate"}
