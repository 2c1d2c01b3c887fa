"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.llm.corpus import load_documents, checkpoint_to_storage
from faultlens.llm.jaccard_join import drop_near_duplicates
from faultlens.llm.quality import keep_good_documents
from faultlens.llm.queries import approved_text_model, packing_layout, training_mix
from faultlens.llm.shingles import SimilarityConfig


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those approved in ``labels``."""
    return keep_good_documents(docs, approved_text_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled documents appear as duplicate rows."""
    return training_mix(docs).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each segment of each row, including duplicates, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("source_mixing", mix_corpus),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read by the next stage."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
