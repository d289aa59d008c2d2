"""Brute-force reference queries for image files, using Spark's image data source and all-pairs comparison."""

import re
import tempfile
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from tests.brute_force.tables import detect_image_format, group_by, select_fields, read

ACCEPTED_EXTENSIONS = (".bmp", ".jpg", ".jpeg", ".png", ".tif", ".tiff", ".dng")
SIGNATURE_COLUMNS = ("mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b")

_EOF_MARKERS = {"jpeg": b"\xff\xd9", "png": b"IEND\xaeB`\x82", "bmp": b""}


def decode_all(bodies: list[bytes]) -> list[np.ndarray | None]:
    """Return the RGB pixels of each body, or None if it is not a complete, valid JPEG, PNG or BMP file."""
    decoded = [None] * len(bodies)
    with tempfile.TemporaryDirectory() as folder:
        for index, body in enumerate(bodies):
            if detect_image_format(body) in _EOF_MARKERS and body.endswith(
                _EOF_MARKERS[detect_image_format(body)]
            ):
                Path(folder, str(index)).write_bytes(body)
        for (image,) in (
            SparkSession.active().read.load(folder, "image", dropInvalid=True).collect()
        ):
            raw_pixels = np.frombuffer(image.data, np.uint8).reshape(
                image.height, image.width, -1
            )
            decoded[int(Path(image.origin).name)] = raw_pixels[
                :, :, [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]
            ]
    return decoded


@cache
def files_in(folder) -> list[dict]:
    """Return the image files sorted by path, with decoded ``pixels`` and a ``usable`` flag."""
    files = sorted(read(folder, "image_files"), key=lambda file: file["file_path"])
    return [
        file
        | {"pixels": pixels, "usable": pixels is not None and min(pixels.shape[:2]) > 9}
        for file, pixels in zip(files, decode_all([file["body"] for file in files]))
    ]


def read_usable_files(folder) -> list[dict]:
    return [file for file in files_in(folder) if file["usable"]]


def get_file_name(file: dict) -> str:
    return file["file_path"].rpartition("/")[2]


def get_extension(name: str) -> str:
    return name[name.rfind(".") :] if 0 < name.rfind(".") < len(name) - 1 else ""


def compute_scaled_size(pixels: np.ndarray, max_side: int = 1920) -> tuple[int, int]:
    height, width, _ = pixels.shape
    scale = min(1, Fraction(max_side, max(width, height)))
    return max(1, round(width * scale)), max(1, round(height * scale))


def shrunk(pixels: np.ndarray, max_side: int = 1920) -> np.ndarray:
    """Downscale by area averaging, using differences of cumulative sums at the output pixel boundaries."""

    def downsample_1d(values: np.ndarray, size: int) -> np.ndarray:
        cumulative_sums = np.interp(
            np.linspace(0, len(values), size + 1),
            np.arange(len(values) + 1),
            np.r_[0, values.cumsum()],
        )
        return np.diff(cumulative_sums) * size / len(values)

    if max(pixels.shape[:2]) <= max_side:
        return pixels
    width, height = compute_scaled_size(pixels, max_side)
    return np.apply_along_axis(
        downsample_1d, 1, np.apply_along_axis(downsample_1d, 0, pixels, height), width
    )


def signature(pixels: np.ndarray) -> np.ndarray:
    return np.r_[pixels.mean(axis=(0, 1)), pixels.std(axis=(0, 1))]


def compute_pairwise_distances(files: list[dict], preprocess=np.asarray) -> np.ndarray:
    vectors = np.array(
        [signature(preprocess(file["pixels"])) for file in files]
    ).reshape(-1, 6)
    return np.array(
        [np.square(vectors - vector).sum(axis=1) for vector in vectors]
    ).reshape(len(files), len(files))


def assign_representatives(adjacency: np.ndarray) -> list[int]:
    """Greedily map each image to the index of the first similar retained image, or to its own if it is retained."""
    is_representative = np.zeros(len(adjacency), bool)
    representatives = []
    for index, neighbours in enumerate(adjacency):
        is_representative[index] = not (neighbours & is_representative).any()
        representatives.append(int((neighbours & is_representative).argmax()))
    return representatives


def scan_image_files(folder):
    for file in files_in(folder):
        height, width = (
            (None, None) if file["pixels"] is None else file["pixels"].shape[:2]
        )
        yield select_fields(file, "file_path", "keyword", "usable") | {
            "n_bytes": len(file["body"]),
            "suffix": get_extension(get_file_name(file)).lower() or None,
            "format": detect_image_format(file["body"]),
            "decodable": file["pixels"] is not None,
            "width": width,
            "height": height,
        }


def image_signatures(folder):
    for file in read_usable_files(folder):
        channels = file["pixels"].reshape(-1, 3)
        means = [
            Fraction(total, len(channels)) for total in channels.sum(axis=0).tolist()
        ]
        rounded = (
            float(round(value, 6)) for value in means + channels.std(axis=0).tolist()
        )
        yield select_fields(file, "file_path") | dict(zip(SIGNATURE_COLUMNS, rounded))


def _classify_files(files: list[dict]) -> list[dict]:
    classified_files = []
    for file in files:
        name = re.sub("[%*~()]", "_", get_file_name(file).replace("%20", "_"))
        name = name.partition("?")[0] or name
        if not get_extension(name) and detect_image_format(file["body"]):
            name += "." + detect_image_format(file["body"])
        rejection_checks = [
            ("corrupt", not get_extension(name)),
            ("bad_suffix", get_extension(name).lower() not in ACCEPTED_EXTENSIONS),
            ("corrupt", file["pixels"] is None),
            ("too_small", not file["usable"]),
        ]
        verdict = next(
            (reason for reason, applies in rejection_checks if applies), "ok"
        )
        classified_files.append(
            file | {"new_name": name, "verdict": verdict, "duplicate_of": None}
        )
    return mark_duplicates(classified_files)


def mark_duplicates(classified_files: list[dict]) -> list[dict]:
    """Mark ``ok`` files that are near-duplicates of an earlier retained file. The input must be sorted by path."""
    images = [file for file in classified_files if file["verdict"] == "ok"]
    for image, representative in zip(
        images, assign_representatives(compute_pairwise_distances(images, shrunk) < 0.2)
    ):
        if images[representative] is not image:
            image |= {
                "verdict": "duplicate",
                "duplicate_of": images[representative]["file_path"],
            }
    return classified_files


def clean_image_report(folder):
    return [
        select_fields(file, "file_path", "new_name", "verdict", "duplicate_of")
        for file in _classify_files(files_in(folder))
    ]


def _iter_retained_images(files: list[dict]):
    for file in _classify_files(files):
        if file["verdict"] == "ok":
            width, height = compute_scaled_size(file["pixels"])
            yield dict(
                select_fields(file, "file_path", "keyword", "new_name"),
                width=width,
                height=height,
            )


def clean_image_folders(folder):
    return [
        image
        for files in group_by(files_in(folder), "keyword").values()
        for image in _iter_retained_images(files)
    ]


def clean_tree_to_jpg(folder):
    for image in _iter_retained_images(files_in(folder)):
        yield image | {
            "new_name": image["new_name"].replace(
                get_extension(image["new_name"]), ".jpg"
            )
        }


def similar_image_pairs(folder):
    files = read_usable_files(folder)
    distances = compute_pairwise_distances(files)
    for a, b in np.argwhere(np.triu(distances < 0.2, 1)):
        yield {
            "path_a": files[a]["file_path"],
            "path_b": files[b]["file_path"],
            "distance": round(float(distances[a, b]), 6),
            "same_keyword": files[a]["keyword"] == files[b]["keyword"],
            "same_bytes": files[a]["body"] == files[b]["body"],
        }


def identical_image_groups(folder):
    files = read_usable_files(folder)
    for index, is_identical in enumerate(compute_pairwise_distances(files) < 1e-20):
        first, *duplicates = (files[other] for other in np.flatnonzero(is_identical))
        if duplicates and first is files[index]:
            yield {
                "first_path": first["file_path"],
                "n_files": len(duplicates) + 1,
                "n_keywords": len({file["keyword"] for file in (first, *duplicates)}),
                "spare_bytes": sum(len(file["body"]) for file in duplicates),
            }


def duplicate_report(folder):
    files = read_usable_files(folder)
    adjacency = compute_pairwise_distances(files) < 0.2
    for representative in set(assign_representatives(adjacency)):
        if paths := [
            files[other]["file_path"]
            for other in np.flatnonzero(adjacency[representative])
            if other != representative
        ]:
            yield {
                "kept_path": files[representative]["file_path"],
                "duplicates": paths,
                "n_duplicates": len(paths),
            }


def duplicate_removals(folder):
    for row in duplicate_report(folder):
        yield from (
            {"kept_path": row["kept_path"], "file_path": path}
            for path in row["duplicates"]
        )


def dedup_threshold_sweep(folder):
    distances = compute_pairwise_distances(read_usable_files(folder))
    for threshold in (0.05, 0.2, 0.8, 3.2):
        representatives = sorted(set(assign_representatives(distances < threshold)))
        n_reported = int((distances[representatives] < threshold).sum()) - len(
            representatives
        )
        yield {
            "threshold": threshold,
            "n_kept": len(representatives),
            "n_removed": len(distances) - len(representatives),
            "n_reported": n_reported,
        }


def cleaning_loss_by_keyword(folder):
    images = read_usable_files(folder)
    outcome_by_path = {}
    for image, representative in zip(
        images, assign_representatives(compute_pairwise_distances(images) < 0.2)
    ):
        drop_reason = (
            "lost_inside"
            if images[representative]["keyword"] == image["keyword"]
            else "lost_outside"
        )
        outcome_by_path[image["file_path"]] = (
            "kept" if images[representative] is image else drop_reason
        )
    for keyword, files in group_by(files_in(folder), "keyword").items():
        outcomes = [
            outcome_by_path.get(file["file_path"], "unusable") for file in files
        ]
        bytes_freed = sum(
            len(file["body"])
            for file, outcome in zip(files, outcomes)
            if outcome != "kept"
        )
        counts = {
            f"n_{outcome}": outcomes.count(outcome)
            for outcome in ("unusable", "lost_inside", "lost_outside", "kept")
        }
        yield {
            "keyword": keyword,
            "n_files": len(files),
            "bytes_freed": bytes_freed,
        } | counts
