"""Identity resolution: link accounts that belong to one person through shared current or historical emails."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, trim, when

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Cluster accounts transitively by email, returning each one's cluster ID (minimum ``customer_id``) and size.

    Emails are trimmed and ASCII-lowercased before matching; values without an '@' never match. Each account links
    only to the minimum ``customer_id`` with that email, so a widely shared email adds just one edge per account.
    """
    normalized_email = when(
        col("email").contains("@"),
        translate(trim("email"), ascii_uppercase, ascii_lowercase),
    )
    emails = (
        accounts.dropna(subset="customer_id").select("customer_id", "email").distinct()
    )
    account_emails = materialize(
        emails.select("customer_id", normalized_email.alias("address"))
    )
    shared_emails = (
        account_emails.dropna(subset="address")
        .groupBy("address")
        .agg(F.min("customer_id").alias("a"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = skew_join(account_emails, shared_emails, "address").select(
        "a", col("customer_id").alias("b")
    )
    clusters = connected_components(
        account_emails.select(col("customer_id").alias("node")).distinct(), edges
    )
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")
