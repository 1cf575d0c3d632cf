"""Account data loaded from saved artifacts rather than source tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.network import Autoencoder
from kinscope.operators.accounts import first_profiles
from kinscope.operators.artifacts import (
    load_or_build_embeddings,
    load_or_fit_feature_stats,
)
from kinscope.operators.autoencoder import embed_rows, read_model
from kinscope.operators.preprocessing import (
    FeatureStats,
    apply_features,
    fit_feature_stats,
    read_stats,
    get_fitted_buckets,
    vector_width,
)
from kinscope.operators.training import TrainingSet
from kinscope.operators.vectors import filter_valid_embeddings
from kinscope.rules import RECENCY_BUCKETS
from kinscope.sources.feature_files import ParsedLines, parse_feature_lines
from kinscope.sources.saved import UpsertTable
from kinscope.sources.tables import read_table


class SavedArtifacts:
    """Saved profiles, embeddings and model weights, loaded lazily from a data directory.

    With a `work_dir`, feature statistics are fitted once and reused unchanged by later runs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir

    @cached_property
    def profiles(self) -> DataFrame:
        """All saved profiles; an account may have several."""
        return read_table(self.spark, self.data_dir, "saved_profiles")

    @cached_property
    def embeddings(self) -> DataFrame:
        """The saved embeddings that are valid for search."""
        return filter_valid_embeddings(
            read_table(self.spark, self.data_dir, "saved_embeddings")
        )

    @cached_property
    def lines(self) -> ParsedLines:
        """The parsed lines of the incoming feature file."""
        return parse_feature_lines(
            read_table(self.spark, self.data_dir, "profile_lines")
        )

    @cached_property
    def stats(self) -> FeatureStats:
        """Feature statistics fitted on all saved profiles."""
        if self.work_dir is None:
            return fit_feature_stats(self.profiles)
        return read_stats(self.saved_stats())

    @cached_property
    def model(self) -> Autoencoder:
        """The saved model, which has an input dimension for every recency bucket."""
        weights = read_table(self.spark, self.data_dir, "saved_weights")
        return read_model(weights, vector_width(RECENCY_BUCKETS))

    def saved_stats(self, fit: bool = True) -> DataFrame:
        """Load the feature statistics table from the work directory."""
        path = f"{self.work_dir}/profile_statistics"
        return load_or_fit_feature_stats(
            self.spark, path, lambda: self.profiles, fit
        ).load()

    def model_inputs(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Convert feature rows to input vectors for the saved model."""
        return apply_features(df, self.stats, keys, RECENCY_BUCKETS)

    def embed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Encode feature rows as L2-normalized embeddings using the saved model."""
        return embed_rows(self.model_inputs(df, keys), self.model)

    def embedding_store(self) -> UpsertTable:
        """Return the (account_id, line_id, embedding) table in the work directory.

        The table is initialized from each account's first profile.
        """

        def build_vectors() -> DataFrame:
            profiles = first_profiles(self.profiles).selectExpr(
                "*", "bigint(NULL) AS line_id"
            )
            return self.model_inputs(profiles, ["account_id", "line_id"])

        path = f"{self.work_dir}/profile_embeddings"
        return load_or_build_embeddings(
            self.spark, path, build_vectors, lambda: self.model
        )

    def training_set(self) -> TrainingSet:
        """Vectorize all profiles for a new model and split them for training and validation."""
        vectors = apply_features(
            self.profiles, self.stats, ["profile_id", "account_id"]
        )
        return TrainingSet(
            vectors, "profile_id", vector_width(get_fitted_buckets(self.stats))
        )
