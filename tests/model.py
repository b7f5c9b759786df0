"""Plain-Python models of the pricing rule and the change-log replay.

They run record by record on small inputs and serve as brute-force checks
for the Spark jobs.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")


def round_cents(x):
    return None if x is None else Decimal(x).quantize(CENT, rounding=ROUND_HALF_UP)


def find_bracket(price, brackets):
    if price is None:
        return None
    for b in brackets:
        lo, hi = b["min_price"], b["max_price"]
        if lo is not None and hi is not None and lo <= price <= hi:
            return b
    return None


def fresh(price, brackets):
    """(matched, bracket_id, tax, final) for a price."""
    b = find_bracket(price, brackets)
    if b is None:
        return False, None, None, None
    rate = b["tax_rate"]
    if rate is None:
        return True, b["tax_bracket_id"], None, None
    tax = round_cents(price * rate)
    return True, b["tax_bracket_id"], tax, round_cents(price + tax)


def reprice(row, brackets):
    hit, bid, tax, fin = fresh(row["base_price"], brackets)
    if hit:
        row["tax_bracket_id"], row["tax_amount"], row["final_price"] = bid, tax, fin


def replay(products, log, brackets):
    """products: list of dict rows; log: list of dict records.  Returns dict code -> row."""
    state = {p["product_code"]: dict(p) for p in products}
    seen = {}
    for r in log:
        seen.setdefault(r["seq"], r)
    for seq in sorted(seen):
        r = seen[seq]
        code = r["product_code"]
        live = code in state
        if r["op"] == "I":
            if live:
                continue
            row = {"product_code": code, "product_name": r["product_name"], "category": r["category"],
                   "base_price": r["base_price"], "tax_bracket_id": None, "tax_amount": None,
                   "final_price": None}
            state[code] = row
            if r["origin"] == "user":
                reprice(row, brackets)
        elif r["op"] == "U":
            if not live:
                continue
            row = state[code]
            if r["sets_name"]:
                row["product_name"] = r["product_name"]
            if r["sets_price"]:
                row["base_price"] = r["base_price"]
                if r["origin"] == "user":
                    reprice(row, brackets)
        elif r["op"] == "D" and live:
            del state[code]
    return state


FIELDS = ["product_name", "category", "base_price", "tax_bracket_id", "tax_amount", "final_price"]


def replay_trace(products, log, brackets):
    """Like ``replay``, also returning per applied record (seq, code, op, origin,
    changed_at, before row or None, after row or None) and the versions list."""
    state = {p["product_code"]: dict(p) for p in products}
    versions = {code: [[None, None, dict(row)]] for code, row in state.items()}
    effects = []
    seen = {}
    for r in log:
        seen.setdefault(r["seq"], r)
    for seq in sorted(seen):
        r = seen[seq]
        code = r["product_code"]
        live = code in state
        before = dict(state[code]) if live else None
        if r["op"] == "I":
            if live:
                continue
            row = {"product_code": code, "product_name": r["product_name"], "category": r["category"],
                   "base_price": r["base_price"], "tax_bracket_id": None, "tax_amount": None,
                   "final_price": None}
            state[code] = row
            if r["origin"] == "user":
                reprice(row, brackets)
        elif r["op"] == "U":
            if not live:
                continue
            row = state[code]
            if r["sets_name"]:
                row["product_name"] = r["product_name"]
            if r["sets_price"]:
                row["base_price"] = r["base_price"]
                if r["origin"] == "user":
                    reprice(row, brackets)
        elif r["op"] == "D":
            if not live:
                continue
            del state[code]
        after = dict(state[code]) if code in state else None
        hist = versions.setdefault(code, [])
        if hist and hist[-1][1] is None:
            hist[-1][1] = seq
        if r["op"] in ("I", "U"):
            hist.append([seq, None, dict(after)])
        effects.append((seq, code, r["op"], r["origin"], r["sets_price"], r["changed_at"], before, after))
    return state, effects, versions
