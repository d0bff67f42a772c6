"""Posting card transactions in arrival order against account balances.

Each command (one card transaction, ordered by ``transaction_id``) is judged
in turn, exactly like a before-insert rule on the transactions table:

1. ``error / unknown_reference`` when the card, its account, the type or a
   non-NULL counterpart does not exist; ``error / missing_value`` when the
   amount is NULL;
2. ``skipped / card_invalid`` when the card's current validity is false
   (NULL passes);
3. a type whose ``is_positive`` is true credits the amount; any other type is
   a debit, ``skipped / insufficient_balance`` when ``balance < amount``;
4. ``error / balance_overflow`` when the new balance reaches 10^8 in absolute
   value;
5. otherwise ``posted``. A posting then sets every card of the account valid
   when the account is ``Open`` and invalid when it is ``Closed`` or
   ``Frozen`` (other statuses leave cards as they are).

Skips and errors change nothing. Only commands on the same account depend on
each other, so the plan is:

* everything that does not depend on order (reference checks, missing
  values, the account's status and opening balance, the card's starting
  validity) is decided with joins, in parallel;
* commands are shuffled by ``account_id`` and sorted by
  ``(account_id, transaction_id)`` inside each partition (an external,
  spill-capable sort), then one ``mapInArrow`` pass streams the sorted
  batches and carries ``(balance, has_posted)`` from row to row. Memory per
  task is one Arrow batch, however many commands one account has. Money is
  folded as integer cents, so arithmetic is exact.

A card's validity after the batch follows from its starting validity, whether
its account posted anything, and the account's status, so the new card
snapshot is a join, not part of the fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import salted_join
from ledgerline.sources.tables import BankTables

# |balance| must stay below 10^8 (decimal(10,2)), i.e. 10^10 cents.
BALANCE_LIMIT_CENTS = 10 ** 10

OUTCOME_COLUMNS = ["transaction_id", "account_id", "status", "reason", "balance_after"]

_FOLD_SCHEMA = ("transaction_id long, account_id long, status string, reason string, "
                "balance_after_cents long, posted boolean, is_credit boolean, amount_cents long, "
                "transaction_type_id long, bank_card_id long, date date, amount decimal(7,2), "
                "counterpart_id long")


def _cents(col: str) -> F.Column:
    return (F.col(col) * F.lit(100)).cast("long")


def _from_cents(col: str) -> F.Column:
    return (F.col(col).cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def new_card_validity(initial: F.Column, has_posted: F.Column, status: F.Column) -> F.Column:
    """Validity of a card after its account has (or has not) posted."""
    synced = (F.when(status == "Open", F.lit(True))
              .when(status.isin("Closed", "Frozen"), F.lit(False))
              .otherwise(initial))
    return F.when(has_posted, synced).otherwise(initial)


def _unknown_counterparts(db: BankTables, cmds: DataFrame) -> DataFrame:
    """Counterpart ids referenced by commands but missing from the counterparts table.

    The referenced ids are reduced to distinct values first (partial
    aggregation, so counterpart 1 costs one row per map task).
    """
    referenced = cmds.select("counterpart_id").filter(F.col("counterpart_id").isNotNull()).distinct()
    return (referenced.join(db.counterparts.select("counterpart_id"), "counterpart_id", "left_anti")
            .withColumn("_cp_unknown", F.lit(True)))


PASS_THROUGH = ["transaction_type_id", "bank_card_id", "date", "amount", "counterpart_id"]


def prepare_commands(db: BankTables, commands: DataFrame) -> DataFrame:
    """Commands with every order-independent fact attached.

    Replayed copies of a transaction are kept here and dropped inside the
    fold, where they arrive next to each other; this saves a shuffle of the
    whole fact table.
    """
    cmds = commands.select("transaction_id", *PASS_THROUGH)
    types = F.broadcast(db.transaction_types.select(  # a fixed handful of rows
        "transaction_type_id", "is_positive", F.lit(True).alias("_type_known")))
    cards = (db.bank_cards.select(F.col("card_id").alias("bank_card_id"), "account_id",
                                  F.col("validity").alias("card_validity"))
             .join(db.accounts.select("account_id", "account_status",
                                      _cents("balance").alias("opening_cents"),
                                      F.lit(True).alias("_account_known")),
                   "account_id", "left")
             .withColumn("_card_known", F.lit(True)))
    rows = cmds.join(types, "transaction_type_id", "left")
    # Many commands name no counterpart, and counterpart 1 takes part in many. Commands are narrowest before they meet their cards.
    rows = salted_join(rows, _unknown_counterparts(db, cmds), "counterpart_id", "left",
                       spread_by="transaction_id", counted=cmds)
    # Card 1 carries a large share of the commands: salted join on the card.
    rows = salted_join(rows, cards, "bank_card_id", "left", spread_by="transaction_id", counted=cmds)
    unknown = (F.col("_card_known").isNull() | F.col("_account_known").isNull()
               | F.col("_type_known").isNull() | F.col("_cp_unknown").isNotNull())
    error = (F.when(unknown, F.lit("unknown_reference"))
             .when(F.col("amount").isNull(), F.lit("missing_value")))
    return rows.select(
        "transaction_id", "account_id", "account_status", "opening_cents", "card_validity",
        F.coalesce(F.col("is_positive"), F.lit(False)).alias("is_credit"),
        _cents("amount").alias("amount_cents"), error.alias("static_error"),
        F.col("_account_known").isNotNull().alias("account_known"), *PASS_THROUGH)


# Columns the fold reads row by row; the others pass through as Arrow columns.
_FOLD_READS = ["transaction_id", "account_id", "account_status", "opening_cents", "card_validity",
               "is_credit", "amount_cents", "static_error"]


#: Commands of one account that are judged together if none of them can be refused for its balance.
BLOCK = 512
#: Stands for the account of an unknown card.
NO_ACCOUNT = -2 ** 63


class _Block:
    """Judges many neighbouring commands of an account that has posted before, without going through them.

    A block is summed up by its running balance. If no debit takes that below zero and it stays within the limit, all
    commands that may post do post, and the balances after them are the running ones. Otherwise one of them is
    refused, which changes what follows, so the block is left to the fold.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.account = pc.fill_null(batch.column("account_id"), NO_ACCOUNT).to_numpy()
        self.ids = batch.column("transaction_id").to_numpy()
        self.credit = batch.column("is_credit").to_numpy(zero_copy_only=False)
        amount = pc.fill_null(batch.column("amount_cents"), 0).to_numpy()
        self.delta = np.where(self.credit, amount, -amount)
        self.error = batch.column("static_error").is_valid().to_numpy(zero_copy_only=False)
        self.card_valid = pc.fill_null(batch.column("card_validity"), True).to_numpy(zero_copy_only=False)

    def judge(self, start: int, account_status: str | None, balance: int, last_id: int):
        """``(new, posted, valid, balances)`` of the block from ``start``, or None if it is not one or has to be folded."""
        end = start + BLOCK
        if end > len(self.ids) or self.account[end - 1] != self.account[start]:
            return None
        new = self.ids[start:end] != np.append(last_id, self.ids[start:end - 1])
        valid = (np.full(BLOCK, account_status == "Open") if account_status in ("Open", "Closed", "Frozen")
                 else self.card_valid[start:end])
        posted = new & valid & ~self.error[start:end]
        balances = balance + np.cumsum(np.where(posted, self.delta[start:end], 0))
        refused = posted & ((np.abs(balances) >= BALANCE_LIMIT_CENTS) | (~self.credit[start:end] & (balances < 0)))
        return None if refused.any() else (new, posted, valid, balances)


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted commands account by account, carrying state across batches.

    Long runs of one account are judged in blocks where possible, so a busy account costs little more than its refusals.
    """
    current = None
    last_id = None
    balance = 0
    has_posted = False
    for batch in batches:
        cols = {c: batch.column(c).to_pylist() for c in _FOLD_READS}
        n = batch.num_rows
        out_status = [None] * n
        out_reason = [None] * n
        out_balance = np.zeros(n, dtype=np.int64)
        out_posted = np.zeros(n, dtype=bool)
        keep = np.ones(n, dtype=bool)
        # Unknown accounts have no balance, before or after.
        unknown = batch.column("opening_cents").is_null().to_numpy(zero_copy_only=False)
        accounts = cols["account_id"]
        ids = cols["transaction_id"]
        blocks, judged, folded = _Block(batch), 0, 0  # rows before these are done, and known to need the fold
        for i in range(n):
            if i < judged:
                continue
            account = accounts[i]
            if account != current:
                current = account
                last_id = None
                balance = cols["opening_cents"][i]
                has_posted = False
            if has_posted and i >= folded:
                block, end = blocks.judge(i, cols["account_status"][i], balance, last_id), i + BLOCK
                if block:
                    new, posted, valid, balances = block
                    keep[i:end], out_posted[i:end], out_balance[i:end] = new, posted, balances
                    errors = cols["static_error"][i:end]
                    out_status[i:end] = ["error" if e else "posted" if v else "skipped" for e, v in zip(errors, valid)]
                    out_reason[i:end] = [e or (None if v else "card_invalid") for e, v in zip(errors, valid)]
                    balance, last_id, judged = int(balances[-1]), ids[end - 1], end
                    continue
                folded = end
            if ids[i] == last_id:
                # A replayed copy of the previous command: already judged.
                keep[i] = False
                continue
            last_id = ids[i]
            error = cols["static_error"][i]
            if error is not None:
                out_status[i], out_reason[i] = "error", error
                out_balance[i] = balance or 0
                continue
            validity = cols["card_validity"][i]
            if has_posted:
                status = cols["account_status"][i]
                if status == "Open":
                    validity = True
                elif status == "Closed" or status == "Frozen":
                    validity = False
            if validity is False:
                out_status[i], out_reason[i] = "skipped", "card_invalid"
            else:
                amount = cols["amount_cents"][i]
                if cols["is_credit"][i]:
                    new = balance + amount
                elif balance < amount:
                    new = None
                    out_status[i], out_reason[i] = "skipped", "insufficient_balance"
                else:
                    new = balance - amount
                if new is not None:
                    if abs(new) >= BALANCE_LIMIT_CENTS:
                        out_status[i], out_reason[i] = "error", "balance_overflow"
                    else:
                        balance = new
                        has_posted = True
                        out_status[i] = "posted"
                        out_posted[i] = True
            out_balance[i] = balance
        out = pa.RecordBatch.from_arrays(
            [batch.column("transaction_id"), batch.column("account_id"),
             pa.array(out_status, pa.string()), pa.array(out_reason, pa.string()),
             pa.array(out_balance, pa.int64(), mask=unknown), pa.array(out_posted, pa.bool_()),
             batch.column("is_credit"), batch.column("amount_cents"),
             *[batch.column(c) for c in PASS_THROUGH]],
            names=["transaction_id", "account_id", "status", "reason", "balance_after_cents",
                   "posted", "is_credit", "amount_cents", *PASS_THROUGH])
        yield out if keep.all() else out.filter(pa.array(keep))


def fold_outcomes(prepared: DataFrame) -> DataFrame:
    """Per-command outcomes, with ``posted``, ``is_credit`` and ``amount_cents`` kept."""
    # Commands of unknown cards or accounts depend on nothing, so they are spread by their ids.
    spread = F.when(~F.col("account_known"), F.col("transaction_id"))
    return (prepared.select("transaction_id", "account_id", "account_status", "opening_cents", "card_validity",
                            "is_credit", "static_error", *PASS_THROUGH, "account_known")
            .repartition(F.col("account_id"), spread)
            .sortWithinPartitions("account_id", "transaction_id")
            .withColumn("amount_cents", _cents("amount"))
            .mapInArrow(_fold_batches, _FOLD_SCHEMA))


def outcomes_view(folded: DataFrame) -> DataFrame:
    """The public outcome columns of folded commands."""
    return folded.select("transaction_id", "account_id", "status", "reason",
                         _from_cents("balance_after_cents").alias("balance_after"))


def account_statements(db: BankTables, folded: DataFrame) -> DataFrame:
    """Every posted command as a line of its account's statement, with the balance after it.

    Lines are numbered per account in posting order; debits are negative.
    """
    order = Window.partitionBy("account_id").orderBy("transaction_id")
    types = db.transaction_types.select("transaction_type_id", F.col("type_name").alias("transaction_type"))
    return (folded.filter(F.col("posted")).withColumn("line_no", F.row_number().over(order).cast("long"))
            .join(db.accounts.select("account_id", "account_number"), "account_id")
            .join(F.broadcast(types), "transaction_type_id")  # a fixed handful of rows
            .select("account_id", "line_no", "account_number", "transaction_id", "date", "transaction_type",
                    F.when(F.col("is_credit"), F.col("amount")).otherwise(-F.col("amount"))
                    .cast("decimal(7,2)").alias("amount"),
                    _from_cents("balance_after_cents").alias("balance_after")))


def balances_on(db: BankTables, folded: DataFrame, asked: DataFrame) -> DataFrame:
    """What accounts held on given days, ``account_id, date``: adds ``balance``.

    A posting counts from its own date on, however late it arrived. Postings and questions are first reduced to one row per
    account and day, so an account's running sum goes over no more rows than there are days, however busy it is.
    """
    signed = F.when(F.col("is_credit"), F.col("amount_cents")).otherwise(-F.col("amount_cents"))
    moved = folded.filter("posted").select("account_id", "date", signed.alias("cents"), F.lit(False).alias("asked"))
    days = (moved.union(asked.select("account_id", "date", F.lit(0).cast("long"), F.lit(True))).groupBy("account_id", "date")
            .agg(F.sum("cents").alias("cents"), F.max("asked").alias("asked")))
    so_far = F.sum("cents").over(Window.partitionBy("account_id").orderBy("date"))
    return (days.withColumn("cents", so_far).filter("asked")
            .join(db.accounts.select("account_id", _cents("balance").alias("opening_cents")), "account_id")
            .select("account_id", "date", ((F.col("opening_cents") + F.col("cents")).cast("decimal(20,0)") / 100)
                    .cast("decimal(20,2)").alias("balance")))


def balances_at_requests(db: BankTables, folded: DataFrame) -> DataFrame:
    """For each service request, what each account of its customer held on the day it was filed."""
    accounts = db.accounts.select("account_id", "customer_id")
    requests = db.service_requests.select("request_id", "customer_id", F.col("date_requested").alias("date"))
    asked = requests.select("customer_id", "date").distinct().join(accounts, "customer_id")
    held = balances_on(db, folded, asked).join(accounts, "account_id")
    return requests.join(held, ["customer_id", "date"]).select("request_id", "account_id", "date", "balance")


def account_results(db: BankTables, folded: DataFrame) -> DataFrame:
    """Per account: opening and final balance, credits, debits and posted count."""
    posted = (folded.filter(F.col("posted"))
              .groupBy("account_id").agg(
                  F.sum(F.when(F.col("is_credit"), F.col("amount_cents")).otherwise(0))
                  .alias("credit_cents"),
                  F.sum(F.when(~F.col("is_credit"), F.col("amount_cents")).otherwise(0))
                  .alias("debit_cents"),
                  F.count(F.lit(1)).alias("posted_count")))
    accounts = db.accounts.select("account_id", _cents("balance").alias("opening_cents"))
    rows = accounts.join(posted, "account_id", "left").fillna(
        0, ["credit_cents", "debit_cents", "posted_count"])
    final = F.col("opening_cents") + F.col("credit_cents") - F.col("debit_cents")
    return rows.select(
        "account_id", _from_cents("opening_cents").alias("opening_balance"),
        (F.col("credit_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("credits"),
        (F.col("debit_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("debits"),
        F.col("posted_count").cast("long"),
        (final.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("final_balance"))


def new_snapshot(db: BankTables, commands: DataFrame, folded: DataFrame,
                 ledger: DataFrame | None = None) -> BankTables:
    """Tables after the batch: balances, card validity and the posted transactions.

    ``ledger`` is the transactions table the posted rows are appended to
    (by default an empty one, when the commands are the whole history).
    """
    results = account_results(db, folded).select(
        "account_id", "final_balance", (F.col("posted_count") > 0).alias("_has_posted"))
    accounts = (db.accounts.join(results, "account_id", "left")
                .withColumn("balance", F.coalesce(F.col("final_balance"), F.col("balance")))
                .select(*db.accounts.columns))
    status = accounts.select("account_id", "account_status").join(
        results.select("account_id", "_has_posted"), "account_id", "left")
    cards = (db.bank_cards.join(status, "account_id", "left")
             .withColumn("validity", new_card_validity(
                 F.col("validity"), F.coalesce(F.col("_has_posted"), F.lit(False)),
                 F.col("account_status")))
             .select(*db.bank_cards.columns))
    posted_rows = folded.filter(F.col("posted")).select(*db.card_transactions.columns)
    base = ledger if ledger is not None else db.card_transactions.limit(0)
    return db.replace(accounts=accounts, bank_cards=cards,
                      card_transactions=base.unionByName(posted_rows))


def post_transactions(db: BankTables, commands: DataFrame,
                      ledger: DataFrame | None = None) -> tuple[BankTables, DataFrame, DataFrame]:
    """Post ``commands`` (card-transaction rows) in ``transaction_id`` order.

    Returns the new tables, the public outcomes and the folded commands
    (outcomes plus amounts, for reconciliation). All lazy: callers that use
    the result more than once should materialize ``folded`` first.
    """
    folded = fold_outcomes(prepare_commands(db, commands))
    return new_snapshot(db, commands, folded, ledger), outcomes_view(folded), folded
