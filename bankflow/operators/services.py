"""The service inbox in order: card blocks, loans and estates, each seeing what came before.

Although requests act on one shared state, no row-by-row fold is needed. Blocks and loans
are decided by who owns a card, which no request changes. An estate depends on the money of
the deceased at its turn: what the cards held at first and the loans paid to them since. No
estate adds to it, because whoever dies is no heir. So a running total per deceased customer
finds the first estate that can be paid, and that one settles all later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.functions import percent_of
from bankflow.operators.ledger import Change, apply_postings
from bankflow.operators.sequence import bucketed_prefix
from bankflow.policy import DEFAULT_POLICY, Policy
from bankflow.session import written
from bankflow.sources.tables import code


def _turn() -> Column:
    return F.struct("requested_at", "request_id")


def _estates(requests: DataFrame, cards: DataFrame, deceased: DataFrame) -> DataFrame:
    """Per estate request ``request_id, wealth, paid_at``: what the deceased has at its turn,
    and the turn of the request that is paid, if any."""
    opening = (cards.withColumnRenamed("user_id", "owner").join(deceased, "owner", "left_semi")
               .groupBy("owner").agg(F.sum("balance").alias("opening")))
    loans = requests.where("kind = 'loan' and reason is null and owner_dies").select(
        "owner", "requested_at", "request_id", F.col("amount").alias("lent"), F.lit(False).alias("valid_heir"))
    turns = requests.where("kind = 'estate' and user_id is not null").select(
        F.col("user_id").alias("owner"), "requested_at", "request_id", F.lit(None).cast("long").alias("lent"),
        F.col("reason").isNull().alias("valid_heir"))
    events = turns.unionByName(loans).withColumn("minute", F.date_trunc("minute", "requested_at"))
    wealth = (bucketed_prefix(events, "owner", ["requested_at", "request_id"], "lent", "minute").where("lent is null")
              .join(opening, "owner", "left")
              .withColumn("wealth", (F.coalesce("opening", F.lit(0)) + F.col("_before")).cast("long")))
    paid = wealth.where("valid_heir and wealth > 0").groupBy("owner").agg(F.min(_turn()).alias("paid_at"))
    return wealth.join(paid, "owner", "left").select("request_id", "wealth", "paid_at")


def _judged(service_requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Every request with ``kind, owner`` (of ``card_id``), ``accepted, reason, credited``."""
    requests = service_requests.withColumn("kind", code("request_type")).withColumnRenamed("reason", "block_reason")
    owners = cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("owner"), F.lit(True).alias("known"))
    deceased = requests.where("kind = 'estate' and user_id is not null").select(F.col("user_id").alias("owner")).distinct()
    requests = (requests.join(owners, "card_id", "left")
                .join(deceased.withColumn("owner_dies", F.lit(True)), "owner", "left"))
    own = F.coalesce(F.col("owner") == F.col("user_id"), F.lit(False))
    requests = requests.withColumn(
        "reason", F.when(F.col("kind") == "emergency_block", F.when(~own, "no_card_matched"))
        .when(F.col("kind") == "loan", F.when(F.coalesce("amount", F.lit(0)) <= 0, "bad_amount").when(~own, "not_owner"))
        .when(F.col("kind") == "estate", F.when(F.col("known").isNull() | F.col("owner_dies").isNotNull(), "bad_heir"))
        .otherwise("bad_type"))
    estate = (F.when(F.coalesce(_turn() > F.col("paid_at"), F.lit(False)), "already_paid")
              .when(F.coalesce("wealth", F.lit(0)) <= 0, "empty_estate").otherwise(F.col("reason")))
    credited = F.when(F.col("kind") == "loan", F.col("amount")).when(F.col("kind") == "estate", F.col("wealth"))
    return (requests.join(_estates(requests, cards, deceased), "request_id", "left")
            .withColumn("reason", F.when(F.col("kind") == "estate", estate).otherwise(F.col("reason")))
            .withColumn("accepted", F.col("reason").isNull() | F.coalesce(F.col("kind") == "emergency_block", F.lit(False)))
            .withColumn("credited", F.when(F.col("accepted"), F.coalesce(credited, F.lit(0))).otherwise(0).cast("long")))


def _postings(judged: DataFrame, cards: DataFrame) -> DataFrame:
    """Signed changes of card balances. The cards of the deceased give all that they hold when
    the estate is paid, earlier loans of the run included."""
    credits = judged.where("credited > 0").select(
        "request_id", "card_id", F.col("credited").alias("delta"),
        F.when(F.col("kind") == "loan", "loan").otherwise("estate_in").alias("kind"))
    paid = judged.where("accepted and kind = 'estate'").select(F.col("user_id").alias("owner"), F.col("request_id").alias("estate_id"), "paid_at")
    lent = (judged.where("accepted and kind = 'loan'").drop("paid_at").join(paid, "owner").where(_turn() < F.col("paid_at"))
            .groupBy("card_id").agg(F.sum("amount").alias("lent")))
    debits = (cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("owner"), "balance")
              .join(paid, "owner").join(lent, "card_id", "left")
              .select(F.col("estate_id").alias("request_id"), "card_id",
                      (-(F.col("balance") + F.coalesce("lent", F.lit(0)))).alias("delta"), F.lit("estate_out").alias("kind")))
    return credits.unionByName(debits)


def settle_service_requests(service_requests: DataFrame, users: DataFrame, cards: DataFrame,
                            policy: Policy = DEFAULT_POLICY, id_offset: int = 0) -> Change:
    """All requests of the inbox in (requested_at, request_id) order.

    A block is always recorded, but only the customer's own card is blocked. A loan goes to
    the customer's own card, blocked or not. An estate moves what the deceased's cards hold
    to the heir's card, once, and blocks those cards and the customer. A credited card above
    its limit is blocked. Balances together grow by exactly the accepted loans.
    Result: request_id, request_type, accepted, reason, credited.
    """
    judged = written(_judged(service_requests, cards), "service-requests")
    postings = written(_postings(judged, cards), "service-postings")
    blocks = judged.where("kind = 'emergency_block' and reason is null").select("card_id")
    next_cards = apply_postings(cards, postings, blocks.unionByName(postings.where("kind = 'estate_out'").select("card_id")))

    accepted = judged.where("accepted")
    estates, loans = accepted.where("kind = 'estate'"), accepted.where("kind = 'loan'")
    dead = estates.select(F.col("user_id").alias("id"), F.lit(True).alias("dead"))
    next_users = (users.join(dead, "id", "left").withColumn("status", F.when(F.col("dead"), "blocked").otherwise(F.col("status")))
                  .select(users.columns))
    number = F.lit(int(id_offset)) + F.col("request_id")
    repayments = loans.select(
        number.alias("id"), "user_id", "card_id", percent_of("amount", policy.loan_repay_percent).alias("amount"),
        (F.col("requested_at") + F.expr(f"INTERVAL {policy.loan_term_months} MONTHS")).alias("payment_date"),
        F.lit("pending").alias("status"), F.col("requested_at").alias("created_at"))
    event = (F.when(F.col("kind") == "loan", "loan_issued").when(F.col("kind") == "estate", "estate_transferred").otherwise("card_blocked"))
    message = (F.when(F.col("kind") == "loan", F.format_string("Loan issued to customer %d: %d", "user_id", "amount"))
               .when(F.col("kind") == "estate", F.format_string("Estate of customer %d transferred to card %d", "user_id", "card_id"))
               .otherwise(F.format_string("Card blocked on request. Customer %d", "user_id")))
    logs = accepted.select(number.alias("log_id"), F.lit(None).cast("long").alias("transaction_id"), event.alias("event_code"),
                           message.alias("message"), F.col("requested_at").alias("created_at"))
    blocked = accepted.where("kind <> 'loan'").select(
        "user_id", F.when(F.col("kind") == "estate", "deceased").otherwise(F.col("block_reason")).alias("reason"),
        F.col("requested_at").alias("blocked_at"))
    return Change(judged.select("request_id", F.col("kind").alias("request_type"), "accepted", "reason", "credited"),
                  {"cards": next_cards, "users": next_users},
                  {"blocked_users": blocked, "scheduled_payments": repayments, "logs": logs, "postings": postings})
