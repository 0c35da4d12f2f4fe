"""Brute-force reference implementations of operations that SQL cannot express. They share no logic with the library."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Sequence
from decimal import Decimal

import numpy as np

from routeloom.schemas import CSV_HEADERS, CSV_SCHEMAS, NUMERIC_FEATURES


def parse_line(kind: str, header: str, line: str) -> dict | str:
    """Parse a CSV line into typed fields, or return the rejection reason if it is invalid."""
    header_names = next(csv.reader([header]))
    fields = next(csv.reader([line]))
    if any(CSV_HEADERS[name] not in header_names for name in CSV_SCHEMAS[kind].names):
        return "header"
    if len(fields) != len(header_names):
        return "field_count"
    try:
        row = {
            column.name: _parse_value(
                fields[header_names.index(CSV_HEADERS[column.name])],
                column.dataType.simpleString(),
            )
            for column in CSV_SCHEMAS[kind]
        }
    except ValueError:
        return "number"
    return "no_id" if row["itin_id"] is None else row


def parse_lines(kind: str, lines: Sequence[dict]) -> list[tuple[dict, dict | str]]:
    """Pair each non-empty data line with its parse result."""
    headers = {
        line["file_name"]: line["line_text"] for line in lines if line["line_no"] == 1
    }
    data_lines = [line for line in lines if line["line_no"] > 1 and line["line_text"]]
    return [
        (line, parse_line(kind, headers.get(line["file_name"], ""), line["line_text"]))
        for line in data_lines
    ]


def parse_archive(archive: dict) -> tuple[tuple, list[dict]]:
    """Return an archive's status and row counts, along with the rows to ingest."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as zip_file:
            (member,) = [name for name in zip_file.namelist() if name.endswith(".csv")]
            header, *lines = re.split("\r?\n", zip_file.read(member).decode())
        if parse_line(archive["kind"], header, "") == "header":
            return ("bad_header", None, None, None), []
    except (zipfile.BadZipFile, ValueError, KeyError):
        return ("unreadable", None, None, None), []
    parsed = [parse_line(archive["kind"], header, line) for line in lines if line]
    valid_rows = [row for row in parsed if isinstance(row, dict)]
    file_period = (archive["file_year"], archive["file_quarter"])
    n_off_period = sum(
        (row["survey_year"], row["survey_quarter"]) != file_period for row in valid_rows
    )
    return (
        "wrong_period" if n_off_period else "ok",
        len(valid_rows),
        len(parsed) - len(valid_rows),
        n_off_period,
    ), ([] if n_off_period else valid_rows)


def filter_complete_routes(routes: Sequence[dict]) -> list[dict]:
    return [
        route
        for route in routes
        if all(route[name] is not None for name in NUMERIC_FEATURES)
    ]


def build_feature_matrix(routes: Sequence[dict]) -> np.ndarray:
    """Build a matrix of the numeric features and one-hot encoded top carrier of complete routes."""
    carriers = sorted({route["top_carrier"] for route in routes} - {None})
    return _build_raw_vectors(
        routes, [*NUMERIC_FEATURES, *[f"carrier_{code}" for code in carriers]]
    )


def compute_z_scores(
    routes: Sequence[dict], columns: Sequence[str] | None = None
) -> np.ndarray:
    """Standardize the features of complete routes, or only ``columns``, using their own mean and standard deviation."""
    raw = (
        np.array([[route[name] for name in columns] for route in routes], float)
        if columns
        else build_feature_matrix(routes)
    )
    has_variance = np.ptp(raw, axis=0) > 0
    return np.where(has_variance, raw - raw.mean(axis=0), 0) / np.where(
        has_variance, raw.std(axis=0), 1
    )


def apply_model(
    routes: Sequence[dict], model_rows: Sequence[dict]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return a stored model's feature names and centers, and the vectors of complete routes scaled by that model."""
    row_by_key = {(row["cluster_no"], row["feature"]): row for row in model_rows}
    features = sorted({row["feature"] for row in model_rows})
    centers = np.array(
        [
            [row_by_key[n, name]["center"] for name in features]
            for n in range(len(row_by_key) // len(features))
        ]
    )
    means, scales = (
        [row_by_key[0, name][stat] for name in features]
        for stat in ("feature_mean", "feature_scale")
    )
    return features, centers, (_build_raw_vectors(routes, features) - means) / scales


def distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - target, axis=1) for target in targets]
    )


def run_lloyd(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm to convergence (at most 300 iterations). Return the centers, labels and iteration count."""
    labels = None
    for iteration in range(1, 301):
        previous_labels, labels = labels, distances(points, centers).argmin(axis=1)
        centers = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else center
                for n, center in enumerate(centers)
            ]
        )
        if np.array_equal(labels, previous_labels):
            break
    return centers, labels, iteration


def best_of_ten_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            weights = distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        centers, labels, _ = run_lloyd(points, centers)
        costs.append(((points - centers[labels]) ** 2).sum())
    return min(costs)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels, strict=True):
        point_distances = np.linalg.norm(points - point, axis=1)
        n_other_members = (labels == label).sum() - 1
        intra_distance = point_distances[labels == label].sum() / max(
            1, n_other_members
        )
        inter_distance = min(
            point_distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if n_other_members
            else 0.0
        )
    return np.array(scores)


def assert_good_clustering(
    routes: Sequence[dict],
    id_column: str,
    k: int,
    cost_tolerance: float = 0.05,
    columns: Sequence[str] | None = None,
) -> None:
    """Validate cluster numbering, distances, convergence and cost for labelled, complete routes."""
    routes = sorted(routes, key=lambda route: route[id_column])
    points = compute_z_scores(routes, columns)
    labels = np.array([route["cluster_no"] for route in routes])
    k = min(k, len(np.unique(points, axis=0)))
    assert list(dict.fromkeys(labels)) == list(range(k))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    sq_distances = (
        distances(
            points, np.array([points[labels == n].mean(axis=0) for n in range(k)])
        )
        ** 2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        [route["sq_distance"] for route in routes],
        assigned_sq_distances,
        rtol=1e-9,
        atol=1e-9,
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= (1 + cost_tolerance) * best_of_ten_cost(points, k) + 1e-9
    )


def _parse_value(text: str, data_type: str) -> object:
    if not text or data_type == "string":
        return text or None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    if data_type == "double" and math.isfinite(float(text)):
        return float(text)
    limit = 2**31 if data_type == "int" else 2**63
    if -limit <= (value := Decimal(text)) < limit and value == int(value):
        return int(value)
    raise ValueError(text)


def _build_raw_vectors(routes: Sequence[dict], features: Sequence[str]) -> np.ndarray:
    def get_feature_value(route: dict, name: str) -> float:
        return (
            route[name]
            if name in NUMERIC_FEATURES
            else route["top_carrier"] == name.removeprefix("carrier_")
        )

    return np.array(
        [[get_feature_value(route, name) for name in features] for route in routes],
        dtype=float,
    )
