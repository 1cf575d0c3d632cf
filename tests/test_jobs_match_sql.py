"""Compare every job expressible in SQL with its DuckDB reference query on the same tables."""

import pytest

from kinscope.plans import (
    audits,
    audits_sql,
    embeddings,
    embeddings_sql,
    evaluation,
    evaluation_sql,
    families,
    families_sql,
    features,
    features_sql,
    ingest_sql,
    lookalikes,
    lookalikes_sql,
    model,
    model_sql,
    profiles,
    profiles_sql,
    steps,
    steps_sql,
)
from kinscope.streaming import serving, serving_sql, summaries, summaries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    features.clean_accounts: features_sql.CLEAN_ACCOUNTS,
    features.clean_wallets: features_sql.CLEAN_WALLETS,
    features.subscription_summary: features_sql.SUBSCRIPTION_SUMMARY,
    features.login_recency: features_sql.LOGIN_RECENCY,
    features.invitation_summary: features_sql.INVITATION_SUMMARY,
    features.kit_counts: features_sql.KIT_COUNTS,
    features.job_counts: features_sql.JOB_COUNTS,
    features.kit_and_job_counts: features_sql.KIT_AND_JOB_COUNTS,
    features.merged_accounts: features_sql.MERGED_ACCOUNTS,
    features.rollup_accounts: features_sql.ROLLUP_ACCOUNTS,
    features.account_features: features_sql.ACCOUNT_FEATURES,
    features.account_features_variant: features_sql.ACCOUNT_FEATURES_VARIANT,
    features.account_features_refresh: features_sql.ACCOUNT_FEATURES_REFRESH,
    features.login_recency_backfill: features_sql.LOGIN_RECENCY_BACKFILL,
    families.verified_activity: families_sql.VERIFIED_ACTIVITY,
    families.rollup_activity: families_sql.ROLLUP_ACTIVITY,
    families.rollup_activity_deep: families_sql.ROLLUP_ACTIVITY_DEEP,
    families.account_roots: families_sql.ACCOUNT_ROOTS,
    families.sibling_login_recency: families_sql.SIBLING_LOGIN_RECENCY,
    families.family_login_recency: families_sql.FAMILY_LOGIN_RECENCY,
    audits.source_validation: audits_sql.SOURCE_VALIDATION,
    audits.unattributed_activity: audits_sql.UNATTRIBUTED_ACTIVITY,
    audits.wallet_fanout_audit: audits_sql.WALLET_FANOUT_AUDIT,
    audits.saved_artifact_audit: audits_sql.SAVED_ARTIFACT_AUDIT,
    profiles.feature_stats_store: profiles_sql.FEATURE_STATS,
    profiles.impute_profiles: profiles_sql.IMPUTE_PROFILES,
    profiles.encode_categories: profiles_sql.ENCODE_CATEGORIES,
    profiles.scale_measures: profiles_sql.SCALE_MEASURES,
    profiles.profile_vectors: profiles_sql.PROFILE_VECTORS,
    profiles.account_vectors: profiles_sql.ACCOUNT_VECTORS,
    profiles.apply_feature_stats: profiles_sql.APPLY_FEATURE_STATS,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    model.train_validation_split: model_sql.TRAIN_VALIDATION_SPLIT,
    model.reconstruct_profiles: model_sql.RECONSTRUCT_PROFILES,
    model.reconstruction_loss: model_sql.RECONSTRUCTION_LOSS,
    model.unusual_profiles: model_sql.UNUSUAL_PROFILES,
    embeddings.embedding_store: embeddings_sql.EMBEDDING_STORE,
    embeddings.embedding_upsert: embeddings_sql.EMBEDDING_UPSERT,
    embeddings.normalize_embeddings: embeddings_sql.NORMALIZE_EMBEDDINGS,
    lookalikes.recommend_account: lookalikes_sql.RECOMMEND_ACCOUNT,
    lookalikes.recommend_batch: lookalikes_sql.RECOMMEND_BATCH,
    lookalikes.similarity_ranking: lookalikes_sql.SIMILARITY_RANKING,
    lookalikes.lookalikes_all_accounts: lookalikes_sql.LOOKALIKES_ALL_ACCOUNTS,
    lookalikes.lookalikes_new_profiles: lookalikes_sql.LOOKALIKES_NEW_PROFILES,
    lookalikes.lookalikes_same_size: lookalikes_sql.LOOKALIKES_SAME_SIZE,
    lookalikes.premium_audience: lookalikes_sql.PREMIUM_AUDIENCE,
    lookalikes.lookalike_lists_refresh: lookalikes_sql.LOOKALIKE_LISTS_REFRESH,
    lookalikes.closed_account_purge: lookalikes_sql.LISTS_AFTER_PURGE,
    evaluation.lookalike_agreement: evaluation_sql.LOOKALIKE_AGREEMENT,
    evaluation.lookalike_exposure: evaluation_sql.LOOKALIKE_EXPOSURE,
    evaluation.lookalike_groups: evaluation_sql.LOOKALIKE_GROUPS,
    evaluation.lookalike_overlap: evaluation_sql.LOOKALIKE_OVERLAP,
    summaries.stream_subscription_summary: features_sql.SUBSCRIPTION_SUMMARY,
    summaries.stream_login_recency: summaries_sql.LATEST_LOGINS,
    summaries.stream_monthly_invitations: summaries_sql.MONTHLY_INVITATIONS,
    summaries.stream_rollup_activity: summaries_sql.ACTIVE_ROOTS,
    serving.stream_profile_embeddings: serving_sql.LATEST_EMBEDDINGS,
    serving.stream_recommendations: serving_sql.ANSWERS,
    steps.materialize_table: ingest_sql.DEDUPLICATED_PROFILES,
    steps.project_columns: steps_sql.PARENT_LINKS,
    steps.filter_verified: steps_sql.VERIFIED_ACCOUNTS,
    steps.filter_code_in: steps_sql.RECORDED_OR_LIVE,
    steps.filter_code_not_in: steps_sql.DONE_INVITATIONS,
    steps.filter_hierarchy_level: steps_sql.NON_ROOTS,
    steps.lookup_account: steps_sql.EXAMPLE_ACCOUNT_PROFILES,
    steps.blank_to_null: steps_sql.BLANKS_AS_NULLS,
    steps.coerce_numeric: steps_sql.BALANCES,
    steps.fill_defaults: steps_sql.FILLED_ACTIVITY,
    steps.truncate_to_int: steps_sql.PREMIUM_FLAGS,
    steps.recode_values: steps_sql.RECODED_STATUSES,
    steps.clamp_non_negative: steps_sql.CLAMPED_BALANCES,
    steps.convert_currency: steps_sql.CONVERTED_PAYMENTS,
    steps.round_half_even: steps_sql.ROUNDED_BALANCES,
    steps.coerce_timestamp: steps_sql.LOGIN_TIMES,
    steps.days_since: steps_sql.LOGIN_AGES,
    steps.recency_bucket: steps_sql.LOGIN_BUCKETS,
    steps.count_by_key: steps_sql.WALLET_COUNTS,
    steps.sum_count_by_key: steps_sql.CURRENCY_TOTALS,
    steps.min_by_key: steps_sql.MIN_LOGIN_AGES,
    steps.conditional_counts: steps_sql.STATUS_COUNTS,
    steps.column_mode: steps_sql.COMPANY_SIZE_MODE,
    steps.value_counts: steps_sql.PARENT_FREQUENCIES,
    steps.child_sums: steps_sql.CHILD_ACTIVITY,
    steps.anchored_join_counts: steps_sql.LEFT_JOINED_ACTIVITY,
    steps.attach_child_count: steps_sql.CHILD_COUNTS,
    steps.impute_mode: steps_sql.FILLED_CATEGORIES,
    steps.impute_mean: steps_sql.FILLED_NUMBERS,
    steps.one_hot_encode: steps_sql.INCOMING_RECENCY_ONE_HOT,
    steps.ordinal_encode: steps_sql.SIZE_CODES,
    steps.standard_scale: steps_sql.SCALED_COUNTS,
    steps.log_scale: steps_sql.SCALED_MONEY,
    steps.encode_rows: steps_sql.PROFILE_LATENT_VECTORS,
    steps.cosine_scores: steps_sql.COSINES,
    steps.top_k_others: steps_sql.BEST_MATCHES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), REFERENCE_SQL_BY_JOB[job], awkward_dir)
