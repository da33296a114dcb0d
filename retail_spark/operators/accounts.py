"""Accounts: sign-up, sign-in, profile lookups and edits.

E-mail matching is Unicode lower-casing only (no trimming).  When several
accounts share an address the lowest id wins, as sign-in resolves it.
Accounts are pre-aggregated to one row per matching key before they meet
the requests, so a join never multiplies rows and a popular address is
reduced map-side rather than shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.functions.hashing import sha1_hex
from retail_spark.operators.common import max_value
from retail_spark.functions.text import is_blank, utf16_length

REGISTRATION_FIELDS = ["username", "email", "password", "address", "contact"]
PROFILE_FIELDS = ["username", "email", "address", "contact", "role"]
MIN_PASSWORD_LENGTH = 6


def registration_verdict(ok_label: str = "valid"):
    """``missing_field``, ``short_password`` or ``ok_label`` for a sign-up form.

    Five fields must be non-empty (spaces are content); then the password
    needs at least 6 UTF-16 code units.
    """
    missing = None
    for name in REGISTRATION_FIELDS:
        cond = is_blank(F.col(name))
        missing = cond if missing is None else (missing | cond)
    return (F.when(missing, F.lit("missing_field"))
            .when(utf16_length(F.col("password")) < MIN_PASSWORD_LENGTH, F.lit("short_password"))
            .otherwise(F.lit(ok_label)))


def validate_registrations(requests: DataFrame) -> DataFrame:
    """Tag every sign-up form; the e-mail's form and duplicates are not checked."""
    return requests.select("seq", registration_verdict().alias("verdict"))


def register_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate sign-up forms and build the new accounts.

    Returns ``(outcomes, new_accounts)``.  A registered form gets id
    ``max(users.id) + seq`` (distinct, above every existing id, increasing
    with ``seq``), the SHA-1 hex of its password and role ``user`` whatever
    was sent.  The plain password appears in neither output.
    """
    top = max_value(users, "id")
    ok = F.col("outcome") == "registered"
    checked = requests.select(
        "seq", "username", "email", "address", "contact",
        registration_verdict("registered").alias("outcome"), sha1_hex(F.col("password")).alias("_hash"))
    outcomes = checked.select(
        "seq", "outcome", F.when(ok, F.lit(top) + F.col("seq")).alias("id"), "username", "email",
        F.when(ok, F.col("_hash")).alias("password_hash"), F.when(ok, F.lit("user")).alias("role"),
        "address", "contact")
    accounts = outcomes.where(ok).select(
        "id", "username", "email", F.col("password_hash").alias("password"), "address", "contact", "role")
    return outcomes.drop("address", "contact"), accounts


def _email_key(col):
    return F.lower(col)


def accounts_by_email(users: DataFrame) -> DataFrame:
    """One row per lower-cased e-mail: the lowest-id account holding it."""
    return (users.groupBy(_email_key(F.col("email")).alias("email_key"))
            .agg(F.min_by(F.struct(F.col("id").alias("user_id"), "username", "role"), F.col("id")).alias("a"))
            .select("email_key", "a.user_id", "a.username", "a.role"))


def lookup_users_by_email(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve typed e-mail addresses (column ``email``) to one account each."""
    winners = accounts_by_email(users)
    joined = keys.join(winners, _email_key(keys["email"]) == winners["email_key"], "left")
    return joined.select(keys["email"], winners["user_id"].isNotNull().alias("found"),
                         "user_id", "username", "role")


def lookup_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Profiles for ``user_id`` keys with a ``found`` flag; never the password."""
    profile = users.select(F.col("id").alias("user_id"), "username", "email", "address", "contact",
                           "role", F.lit(True).alias("_hit"))
    return (keys.select("user_id").join(profile, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                    "username", "email", "address", "contact", "role"))


def match_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Label sign-in attempts ``missing_field``, ``invalid`` or ``ok``.

    An attempt is ok when an account's e-mail equals the typed one ignoring
    case and its stored hash equals, ignoring case, the SHA-1 hex of the typed
    password; the lowest such id wins.  Output: ``seq, outcome, user_id, role,
    is_admin``.  No password or hash is returned.
    """
    credentials = (users.groupBy(_email_key(F.col("email")).alias("_ek"),
                                 F.lower(F.col("password")).alias("_ph"))
                   .agg(F.min_by(F.struct(F.col("id").alias("uid"), F.col("role").alias("urole")),
                                 F.col("id")).alias("w")))
    missing = is_blank(F.col("email")) | is_blank(F.col("password"))
    typed = attempts.select(
        "seq", missing.alias("_missing"),
        F.when(~missing, _email_key(F.col("email"))).alias("_ek"),
        F.when(~missing, sha1_hex(F.col("password"))).alias("_ph"))
    joined = typed.join(credentials, ["_ek", "_ph"], "left")
    ok = F.col("w").isNotNull() & ~F.col("_missing")
    outcome = (F.when(F.col("_missing"), F.lit("missing_field"))
               .when(ok, F.lit("ok")).otherwise(F.lit("invalid")))
    return joined.select(
        "seq", outcome.alias("outcome"),
        F.when(ok, F.col("w.uid")).alias("user_id"),
        F.when(ok, F.col("w.urole")).alias("role"),
        (ok & F.coalesce(F.col("w.urole") == "admin", F.lit(False))).alias("is_admin"))


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """Lower-cased e-mails held by two or more accounts, with all their ids."""
    return (users.groupBy(_email_key(F.col("email")).alias("email_key"))
            .agg(F.count("id").alias("account_count"), F.min("id").alias("winner_id"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("account_count") >= 2))


def patch_users(users: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partial profile updates; returns ``(next_users, unknown_patches)``.

    Per account and field, the non-empty value with the highest ``seq``
    replaces the old one; a new password is stored as its SHA-1 hex.
    Patches for unknown or null accounts change nothing and are listed.
    """
    keyed = patches.where(F.col("user_id").isNotNull())
    aggs = []
    for name in PROFILE_FIELDS + ["password"]:
        present = ~is_blank(F.col(name))
        aggs.append(F.max_by(F.col(name), F.when(present, F.col("seq"))).alias(f"_new_{name}"))
    latest = keyed.groupBy(F.col("user_id").alias("id")).agg(*aggs)
    joined = users.join(latest, "id", "left")
    cols = [F.col("id")]
    for name in ["username", "email"]:
        cols.append(F.coalesce(F.col(f"_new_{name}"), F.col(name)).alias(name))
    cols.append(F.coalesce(sha1_hex(F.col("_new_password")), F.col("password")).alias("password"))
    for name in ["address", "contact", "role"]:
        cols.append(F.coalesce(F.col(f"_new_{name}"), F.col(name)).alias(name))
    next_users = joined.select(*cols)
    unknown = (patches.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
               .select("seq", "user_id", F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
                       .otherwise(F.lit("unknown_user")).alias("reason")))
    return next_users, unknown
