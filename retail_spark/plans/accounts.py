"""Sign-up, sign-in and profile jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators import accounts as ops
from retail_spark.operators.carts import load_carts
from retail_spark.session import job_folder
from retail_spark.sources.appends import add_rows, finish_append
from retail_spark.sources.sinks import write_result, write_table
from retail_spark.sources.tables import ShopTables


def _kind(t: ShopTables, kind: str) -> DataFrame:
    return t.account_requests.where(F.col("kind") == kind)


def validate_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Tag every sign-up form without creating accounts."""
    return ops.validate_registrations(_kind(ShopTables(spark, base), "register"))


def account_registration(spark: SparkSession, base: str, out: str | None = None,
                         append_in_place: bool = False) -> DataFrame:
    """Validate sign-up forms and append valid ones as accounts.

    With ``append_in_place`` the accounts are appended to the user table
    under ``base``; otherwise its next version is written to ``out``.  A run after one that was
    interrupted while appending finishes that one and returns its outcomes.
    """
    if append_in_place and (left := finish_append(spark, base, "account_registration")):
        return spark.read.parquet(os.path.join(left, "outcomes"))
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "account_registration")
    outcomes, accounts = ops.register_users(t.shop_users, _kind(t, "register"))
    outcomes = write_result(outcomes, os.path.join(out, "outcomes"))
    add_rows(spark, base, "account_registration", out, {"shop_users": accounts}, append_in_place)
    return outcomes


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    """Profiles of the user ids orders refer to."""
    t = ShopTables(spark, base)
    keys = t.shop_orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return ops.lookup_users(keys, t.shop_users)


def lookup_users_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Resolve sign-in e-mails to one account each."""
    t = ShopTables(spark, base)
    keys = _kind(t, "login").where(F.col("email").isNotNull()).select("email").distinct()
    return ops.lookup_users_by_email(keys, t.shop_users)


def match_logins(spark: SparkSession, base: str) -> DataFrame:
    """Label every sign-in attempt."""
    t = ShopTables(spark, base)
    return ops.match_logins(_kind(t, "login"), t.shop_users)


def login_cart_restore(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Resolve sign-ins and reload each signed-in user's saved cart."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "login_cart_restore")
    labels = write_result(ops.match_logins(_kind(t, "login"), t.shop_users), os.path.join(out, "logins"))
    ok = labels.where(F.col("outcome") == "ok").select("seq", "user_id")
    carts = load_carts(t.cart_items, t.products)
    return ok.join(carts, "user_id", "inner").select(
        "seq", "user_id", "line_seq", "product_id", "quantity", "product_name", "price", "image")


def shared_email_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts sharing an e-mail up to case."""
    return ops.shared_email_accounts(ShopTables(spark, base).shop_users)


def profile_updates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply profile-edit forms as partial updates; write the next user table."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "profile_updates")
    next_users, unknown = ops.patch_users(t.shop_users, _kind(t, "patch"))
    write_result(unknown, os.path.join(out, "unknown_accounts"))
    return write_table(next_users, "shop_users", os.path.join(out, "shop_users"))
