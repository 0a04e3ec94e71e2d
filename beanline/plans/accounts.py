"""Account table jobs: distinct emails, consolidated versions, history, shared identities and the duplicate repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators.components import connected_components
from beanline.operators.dedupe import keep_first, latest_version
from beanline.session import stage_table
from beanline.sources.tables import read_table

ACCOUNT_COLUMNS = ("account_id", "created", "updated", "first_name", "last_name", "email")
# Newest first: latest update, then created, email, last and first name; nulls lowest.
NEWEST_FIRST = ("updated", "created", "email", "last_name", "first_name")


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_accounts")


def distinct_account_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct email values, compared exactly; null is one value."""
    return _accounts(spark, folder).select("email").distinct()


DISTINCT_ACCOUNT_EMAILS_SQL = "SELECT DISTINCT email FROM customer_accounts"


def account_versions_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account and email with the first creation and the last update."""
    return _accounts(spark, folder).groupBy("account_id", "email").agg(
        F.min("created").alias("created"), F.max("updated").alias("updated"))


ACCOUNT_VERSIONS_CONSOLIDATED_SQL = """
SELECT account_id, email, min(created) AS created, max(updated) AS updated FROM customer_accounts GROUP BY ALL
"""


def repaired_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account id: the newest version, ties broken by the remaining columns."""
    return latest_version(accounts.select(*ACCOUNT_COLUMNS), "account_id", NEWEST_FIRST)


ACCOUNT_DUPLICATE_REPAIR_SQL = """
SELECT account_id, created, updated, first_name, last_name, email FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated DESC NULLS LAST, created DESC NULLS LAST,
         email DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS rn
  FROM customer_accounts) WHERE rn = 1
"""


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every account with the period in which its details were valid."""
    accounts = _accounts(spark, folder).select(*ACCOUNT_COLUMNS)
    versions = keep_first(accounts, ["account_id", "updated"], [F.col(c).desc_nulls_last() for c in NEWEST_FIRST[1:]])
    in_order = Window.partitionBy("account_id").orderBy("updated")
    return (versions.withColumn("version", F.row_number().over(in_order)).withColumn("valid_to", F.lead("updated").over(in_order))
            .select("account_id", "version", F.col("updated").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), "first_name", "last_name", "email"))


ACCOUNT_HISTORY_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, updated ORDER BY created DESC NULLS LAST,
                 email DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS rn FROM customer_accounts)
  WHERE rn = 1)
SELECT account_id, CAST(row_number() OVER w AS INT) AS version, updated AS valid_from, lead(updated) OVER w AS valid_to,
       lead(updated) OVER w IS NULL AS is_current, first_name, last_name, email
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY updated)
"""


def account_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every account: accounts that share an email address, directly or through others.

    Emails count without surrounding spaces and letter case. Each account is linked to
    the least account of its emails, so a shared address needs no pairs of accounts.
    """
    accounts = _accounts(spark, folder).select("account_id", F.lower(F.trim("email")).alias("email"))
    held = accounts.where("email <> ''").distinct()
    least = stage_table(held.groupBy("email").agg(F.min("account_id").alias("least")), "least-accounts")
    groups = connected_components(held.join(least, "email").select("account_id", "least"), "account_id", "least")
    named = accounts.select("account_id").distinct().join(groups.withColumnRenamed("node", "account_id"), "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("group_id"))
    named = stage_table(named, "account-groups")
    sizes = stage_table(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes")
    return named.join(sizes, "group_id").select("account_id", "group_id", "group_size")


ACCOUNT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT account_id, lower(trim(email)) AS email FROM customer_accounts WHERE trim(email) <> ''),
l AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM e a JOIN e b USING (email)),
g AS (SELECT DISTINCT account_id AS a, account_id AS b FROM customer_accounts UNION SELECT g.a, l.b FROM g JOIN l ON g.b = l.a),
n AS (SELECT a AS account_id, min(b) AS group_id FROM g GROUP BY 1)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM n
"""
