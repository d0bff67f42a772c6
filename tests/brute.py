"""Plain-Python statements of the write operators, row by row, for small inputs."""

from __future__ import annotations

from decimal import Decimal


def post_in_order(types, cards, accounts, counterparts, commands):
    """Sequential posting over plain rows.

    ``types``: id -> is_positive; ``cards``: id -> (account_id, validity);
    ``accounts``: id -> (status, balance); ``counterparts``: set of ids;
    ``commands``: iterable of (transaction_id, type_id, card_id, amount, counterpart_id).
    Returns (outcomes by id, final balances, final card validity).
    """
    balance = {a: b for a, (s, b) in accounts.items()}
    validity = {c: v for c, (a, v) in cards.items()}
    out = {}
    seen = set()
    for tid, type_id, card_id, amount, cp in sorted(commands, key=lambda r: r[0]):
        if tid in seen:
            continue
        seen.add(tid)
        account = cards[card_id][0] if card_id in cards else None
        if (card_id not in cards or account not in accounts or type_id not in types
                or (cp is not None and cp not in counterparts)):
            out[tid] = (account, "error", "unknown_reference",
                        balance.get(account) if account in accounts else None)
            continue
        if amount is None:
            out[tid] = (account, "error", "missing_value", balance[account])
            continue
        if validity[card_id] is False:
            out[tid] = (account, "skipped", "card_invalid", balance[account])
            continue
        if types[type_id] is True:
            new = balance[account] + amount
        elif balance[account] < amount:
            out[tid] = (account, "skipped", "insufficient_balance", balance[account])
            continue
        else:
            new = balance[account] - amount
        if abs(new) >= Decimal(10) ** 8:
            out[tid] = (account, "error", "balance_overflow", balance[account])
            continue
        balance[account] = new
        status = accounts[account][0]
        for c, (a, _) in cards.items():
            if a == account:
                if status == "Open":
                    validity[c] = True
                elif status in ("Closed", "Frozen"):
                    validity[c] = False
        out[tid] = (account, "posted", None, new)
    return out, balance, validity
