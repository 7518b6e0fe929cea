"""Brute-force reference implementations for small inputs."""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from tallymill.plans import sql
from tests.support import connect_duckdb


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\r\n\f]+", text or "")


def word_counts(tables_dir: str) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for row in table(tables_dir, "corpus_lines"):
        counts[row["file_name"]].update(split_words(row["line"]))
    return counts


def document_frequencies(counts: dict[str, Counter]) -> Counter:
    return Counter(word for tf in counts.values() for word in tf)


def tf_idf_matrix(tables_dir: str) -> tuple[list[str], np.ndarray]:
    """Return document names and L2-normalized TF-IDF vectors.

    Only words that occur in at least 1% of documents are included.
    """
    counts = word_counts(tables_dir)
    n_docs = sum(
        row["file_name"][0] not in "_." for row in table(tables_dir, "corpus_files")
    )
    idf = {
        word: math.log10(n_docs / (doc_freq + 1))
        for word, doc_freq in document_frequencies(counts).items()
        if doc_freq >= n_docs / 100
    }
    vectors = {
        doc: np.array([tf[w] * idf[w] for w in idf]) for doc, tf in counts.items()
    }
    names = sorted(doc for doc, vector in vectors.items() if vector.any())
    return names, np.array(
        [vectors[doc] / np.linalg.norm(vectors[doc]) for doc in names]
    )


def load_valid_vectors(
    tables_dir: str, name: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the parsed columns and vector matrix of a table's valid lines, ordered by ID."""
    with connect_duckdb(tables_dir) as connection:
        columns = connection.sql(f"FROM {sql.vectors(name)} ORDER BY id").fetchnumpy()
    return columns, np.array(columns["vector"].tolist())


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([((points - other) ** 2).sum(axis=1) for other in others]).T


def compute_centers(
    points: np.ndarray, labels: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            points[labels == k].mean(axis=0) if k in labels else center
            for k, center in enumerate(centers)
        ]
    )


class LloydIteration(NamedTuple):
    labels: np.ndarray
    cost: float
    centers: np.ndarray
    shift: float


def run_lloyd(
    points: np.ndarray, centers: np.ndarray, max_rounds: int = 100
) -> list[LloydIteration]:
    iterations = []
    while len(iterations) < max_rounds and (
        not iterations or iterations[-1].shift > 1e-6
    ):
        distances = squared_distances(points, centers)
        labels = distances.argmin(axis=1)
        new_centers = compute_centers(points, labels, centers)
        shift = np.linalg.norm(new_centers - centers, axis=1).max()
        iterations.append(
            LloydIteration(
                labels, float(distances.min(axis=1).sum()), new_centers, float(shift)
            )
        )
        centers = new_centers
    return iterations


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in set(labels)}
    for index, (distances, cluster) in enumerate(
        zip(squared_distances(points, points), labels)
    ):
        inter_cluster_means = [
            distances[mask].mean() for label, mask in masks.items() if label != cluster
        ]
        if inter_cluster_means and masks[cluster].sum() > 1:
            a = distances[masks[cluster]].sum() / (masks[cluster].sum() - 1)
            b = min(inter_cluster_means)
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def nearest_by_cosine(
    vectors: dict[str, dict[str, float]], n_neighbors: int
) -> list[tuple]:
    norms = {doc: math.hypot(*vector.values()) for doc, vector in vectors.items()}
    rows = []
    for doc, doc_vector in vectors.items():
        cosines = {
            other: sum(doc_vector[w] * other_vector[w] for w in shared_terms)
            / (norms[doc] * norms[other])
            for other, other_vector in vectors.items()
            if other != doc
            and (shared_terms := doc_vector.keys() & other_vector.keys())
        }
        neighbors = sorted(
            (-round(cosine, 6), other, cosine) for other, cosine in cosines.items()
        )[:n_neighbors]
        rows += [
            (doc, rank, other, cosine)
            for rank, (_, other, cosine) in enumerate(neighbors, 1)
        ]
    return rows
