"""Payment allocation against a sequential implementation of the rule, on generated orders."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlake.operators import allocation

SCHEMA = ("order_id long, order_detail_id long, sku_price decimal(16,2), sku_num long, "
          "original_total_amount decimal(16,2), final_total_amount decimal(16,2)")


def sequential_shares(lines, original, final):
    """The rule line by line: the first line closing the original total takes the remainder."""
    def half_up(n, d):
        if d == 0:
            return 0
        if d < 0:
            n, d = -n, -d
        return (2 * n + d) // (2 * d)
    seen_amount, seen_share, closed, out = 0, 0, False, []
    for price, qty in lines:
        amount = price * qty
        if not closed and amount == original - seen_amount:
            share, closed = final - seen_share, True
        else:
            share = half_up(final * amount, original)
        seen_amount += amount
        seen_share += share
        out.append(share)
    return out


cents = st.integers(min_value=0, max_value=500_000)
order = st.tuples(
    st.lists(st.tuples(cents, st.integers(min_value=0, max_value=9)), min_size=1, max_size=6),
    st.sampled_from(["exact", "other"]), st.integers(min_value=-100_000, max_value=2_000_000),
    st.integers(min_value=0, max_value=3_000_000))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=40))
def test_allocation_equals_sequential_rule(spark, orders):
    rows, expected = [], {}
    for oid, (lines, kind, final, other) in enumerate(orders):
        original = sum(p * q for p, q in lines) if kind == "exact" else other
        shares = sequential_shares(lines, original, final)
        for i, ((price, qty), share) in enumerate(zip(lines, shares)):
            rows.append((oid, i, Decimal(price).scaleb(-2), qty, Decimal(original).scaleb(-2),
                         Decimal(final).scaleb(-2)))
            expected[(oid, i)] = Decimal(share).scaleb(-2)
        if kind == "exact":
            assert sum(shares) == final
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.order_id, r.order_detail_id): r.final_detail_amount for r in allocation.allocate(df).collect()}
    assert got == expected
