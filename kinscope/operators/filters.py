"""Projections and row filters, all of which are pushed down to the scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from kinscope.functions.cleaning import code_in, code_not_in
from kinscope.rules import NO_PARENT, VERIFIED


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a source-to-target name `mapping`."""
    return df.select(*mapping).toDF(*mapping.values())


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Fill missing values with the given per-column defaults."""
    return df.fillna(dict(defaults))


def filter_code_in(df: DataFrame, column: str, codes: Iterable[int]) -> DataFrame:
    """Keep rows whose code, stored as a number or a string, is in `codes`."""
    return df.filter(code_in(col(column), codes))


def filter_code_not_in(df: DataFrame, column: str, codes: Iterable[int]) -> DataFrame:
    """Return the complement of `filter_code_in`, including rows with a missing code."""
    return df.filter(code_not_in(col(column), codes))


def filter_verified(accounts: DataFrame) -> DataFrame:
    """Keep only verified accounts."""
    return filter_code_in(accounts, "verified", [VERIFIED])


def is_root() -> Column:
    """Return a predicate matching root accounts. An account with a null `parent_id` is not a root."""
    return expr(f"parent_id <=> {NO_PARENT}")


def filter_hierarchy_level(accounts: DataFrame, roots: bool) -> DataFrame:
    """Keep root accounts if `roots` is true, otherwise keep non-root accounts."""
    return accounts.filter(is_root() if roots else ~is_root())


def verified_roots(accounts: DataFrame) -> DataFrame:
    """Return the ids of verified root accounts, which are the accounts in the feature table."""
    return filter_hierarchy_level(filter_verified(accounts), roots=True).select(
        "account_id"
    )


def sub_accounts(accounts: DataFrame) -> DataFrame:
    """Keep accounts that reference a parent, whether or not that parent exists."""
    return accounts.filter(f"parent_id <> {NO_PARENT}")


def lookup_account(df: DataFrame, account_id: int) -> DataFrame:
    """Return the rows for one account, or an empty DataFrame if it is not found."""
    return lookup_accounts(df, [account_id])


def lookup_accounts(df: DataFrame, account_ids: Iterable[int]) -> DataFrame:
    """Return the rows for the given account ids."""
    return df.filter(col("account_id").isin(list(account_ids)))
