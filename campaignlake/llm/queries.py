"""Queries that run each corpus operator on a full table of a corpus folder, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm.corpus import Corpus, select_texts
from campaignlake.llm.exact_dedup import normalize_text, find_exact_duplicates
from campaignlake.llm.html_extraction import extract_main_text, fit_weights
from campaignlake.llm.line_dedup import dedup_lines
from campaignlake.llm.mixing import compute_sampling_decisions
from campaignlake.llm.neighbours import find_nearest_neighbours
from campaignlake.llm.packing import tokenize_and_chunk, pack_sequences
from campaignlake.llm.simhash import find_near_duplicates
from campaignlake.llm.token_counts import count_document_tokens
from campaignlake.llm.tokenizer import resolve_tokenizer_path
from campaignlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from campaignlake.llm.warc import (
    extract_pages,
    read_archives,
    sha1_base32,
    write_archives,
)
from campaignlake.storage.scratch import create_temp_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
QUERY_SAMPLE_INTERVAL = 100


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    vectors = Corpus(spark, folder).embeddings()
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical document and the SHA-256 of its text with whitespace removed."""
    docs = Corpus(spark, folder).documents()
    digests = select_texts(docs).select(
        "doc_id", F.sha2(normalize_text(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = find_near_duplicates(Corpus(spark, folder).documents())
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and removed line count."""
    return dedup_lines(
        Corpus(spark, folder).documents().select("doc_id", "text"),
        count_as="lines_removed",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability, fitted by raking, and whether it was sampled for training."""
    return compute_sampling_decisions(Corpus(spark, folder).documents())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scores = score_toxicity(
        Corpus(spark, folder).documents(), toxicity_model(spark, folder)
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_document_tokens(
        Corpus(spark, folder).documents(), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages that mark up their article."""
    pages = Corpus(spark, folder).pages()
    texts = extract_main_text(pages, fit_weights(pages))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "start",
        "end",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and read them back, checking that every record is intact."""
    archive_dir = create_temp_folder(spark, "archives")
    n_written = (
        write_archives(Corpus(spark, folder).pages(), archive_dir)
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )
    payload = F.col("payload")
    size = F.length(payload).cast("long").alias("payload_bytes")
    digest = sha1_base32(payload).alias("payload_digest")
    pages = extract_pages(read_archives(spark, archive_dir), F.struct(size, digest))
    if (n_intact := pages.count()) != n_written:
        raise OSError(
            f"{n_intact} of the {n_written} records in {archive_dir} are intact"
        )
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    return packing_layout(Corpus(spark, folder).documents())


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packing as (doc_id, piece, start, length, ids_crc32, sequence_id, offset), checksumming the ids."""
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, holding out a third for evaluation."""
    corpus = Corpus(spark, folder)
    return train_toxicity(corpus.documents(), corpus.labels().filter(~_is_holdout()))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
