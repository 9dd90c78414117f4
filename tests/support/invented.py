"""Small test tables covering edge cases. All names, files and corrupt records are synthetic."""

from __future__ import annotations

import json
import math
import struct
import zlib
from datetime import datetime, timedelta, timezone
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
DIMENSION = 128

# "Abel" sorts before the one-vs-all label "All". The last two labels sort differently in UTF-8 and UTF-16.
CLASS_COUNTS = {
    "barn owl": 230,
    "Abel": 120,
    "k_unit": 60,
    "Émeu": 40,
    "Abel ": 9,
    "～": 20,
    "🐈": 20,
}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float64())
_IMAGE_TYPE = pa.struct(
    {"origin": pa.string()}
    | dict.fromkeys(("height", "width", "nchannels", "mode"), pa.int32())
    | {"data": pa.binary()}
)
_WRITE_LOG_FIELDS = {
    "write_id": pa.int64(),
    "path": pa.string(),
    "modified_at": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "image_files": _WRITE_LOG_FIELDS | {"content": pa.binary()},
    "feature_files": _WRITE_LOG_FIELDS | {"content": pa.string()},
    "wide_feature_files": _WRITE_LOG_FIELDS | {"content": pa.string()},
    "feature_vectors": {
        "item_id": pa.string(),
        "label": pa.string(),
        "features": _VECTOR_TYPE,
        "extracted_at": _TIMESTAMP_TYPE,
    },
    "decoded_images": {"image_id": pa.int64(), "image": _IMAGE_TYPE},
    "network_layers": {
        "layer_no": pa.int64(),
        "layer_name": pa.string(),
        "kind": pa.string(),
    }
    | dict.fromkeys(("side", "n_in", "n_out"), pa.int32())
    | dict.fromkeys(("weights", "bias"), pa.list_(pa.float32())),
    "saved_models": {
        "model_id": pa.int64(),
        "label0": pa.string(),
        "label1": pa.string(),
        "num_iter": pa.int32(),
        "step_size": pa.float64(),
        "reg_param": pa.float64(),
        "weights": _VECTOR_TYPE,
    },
    "breeds": {"label": pa.string(), "species": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

Tables = dict[str, list[tuple]]


def write(tables: Tables, data_dir: Path) -> str:
    for table_name, rows in tables.items():
        write_rows(table_name, rows, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def write_rows(table_name: str, rows: list[tuple], path: Path) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


@cache
def awkward() -> Tables:
    rng = np.random.default_rng(7)
    return {
        "feature_vectors": _generate_feature_vectors(rng),
        "feature_files": _generate_feature_files(rng, DIMENSION, 25),
        "wide_feature_files": _generate_feature_files(rng, 4096, 5),
        "image_files": _generate_image_files(rng),
        "decoded_images": _generate_decoded_images(rng),
        "network_layers": _generate_network_layers(rng),
        "saved_models": _generate_saved_models(rng),
        "breeds": [("Abel", "cat"), ("🐈", "cat"), ("k_unit", "dog"), ("～", "dog")]
        + [("barn owl", "bird"), ("Émeu", None), ("ghost", "dog")],
        "embeddings": [(i, rng.normal(size=64), i % 3 * 6 - 1) for i in range(90)]
        + [
            (90, None, 5),
            (91, [1.0] * 63, 5),
            (92, [math.nan] * 64, 5),
            (93, [1.0] * 64, None),
        ],
    }


def one_class() -> Tables:
    """Return tables with a single class and no valid saved model."""
    tables = dict(awkward())
    for name in ("feature_files", "wide_feature_files", "image_files"):
        tables[name] = [row for row in tables[name] if "/k9_unit" in row[1]]
    tables["feature_vectors"] = [
        row for row in tables["feature_vectors"] if row[1] == "k_unit"
    ]
    tables["decoded_images"] = tables["decoded_images"][:5]
    tables["embeddings"] = [row for row in tables["embeddings"] if row[2] == 5]
    tables["saved_models"] = [(1, "All", "k_unit", 10, 1.0, 0.01, None)]
    tables["image_files"].append(
        (9000, "found/5.jpg", START_TIME, png(np.zeros((2, 2, 3), np.uint8)))
    )
    return tables


def empty() -> Tables:
    model_tables = ("network_layers", "saved_models")
    return {
        name: rows if name in model_tables else [] for name, rows in awkward().items()
    }


def png(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, channels) uint8 array as a greyscale, grey-alpha, RGB or RGBA PNG."""
    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    body = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    chunks = (b"IHDR" + header, b"IDAT" + body, b"IEND")
    framed = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def vector(
    rng: np.random.Generator, label: str, dimension: int = DIMENSION
) -> list[float]:
    """Generate a sparse vector around the label's centroid, with enough noise for classes to overlap."""
    noisy = 0.7 * _generate_centroid(label, dimension) + rng.normal(size=dimension) - 1
    return (2 * np.maximum(noisy, 0)).tolist()


def _generate_centroid(label: str, dimension: int = DIMENSION) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(label.encode())).normal(size=dimension)


def _make_image_path(label: str, number: int | str) -> str:
    return f"card 2 (100% full)/{label.replace('k_', 'k9_')}_{number}.jpg"


def _generate_timestamp(rng: np.random.Generator) -> datetime:
    return START_TIME + timedelta(microseconds=int(rng.integers(4 * 86_400_000_000)))


def _generate_feature_vectors(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (_make_image_path(label, number) + ".json", label, vector(rng, label))
        for label, count in CLASS_COUNTS.items()
        for number in range(15, 15 + count)
    ]
    valid = vector(rng, "Abel")
    duplicate = vector(rng, "barn owl")
    rows += [
        (f"copy/{n}.jpg.json", "barn owl" if n % 9 else "Abel", duplicate)
        for n in range(150)
    ]
    names = (
        "_lead_007",
        "Abel_" + "9" * 40,
        "7/no number",
        "x_3_y_08z",
        "zero_000",
        "a%20[b]:c_7",
    )
    rows += [(f"_odd/{name}.jpg.json", "Abel", vector(rng, "Abel")) for name in names]
    rows += [
        (f"no class/{n}", label, valid) for n, label in enumerate((None, "", "All"))
    ]
    edge_cases = [
        None,
        [],
        valid[1:],
        valid + [1.0],
        [0.0] * 128,
        [-0.0] * 128,
        [-v for v in valid],
    ]
    edge_cases += [
        [value, *valid[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        (f"strange/{n}.jpg.json", "k_unit", values)
        for n, values in enumerate(edge_cases)
    ]
    candidate_ids = [f"spare/{n}.jpg.json" for n in range(40)]
    test_ids = [item_id for item_id in candidate_ids if plain.bucket(item_id) >= 80]
    train_ids = [item_id for item_id in candidate_ids if plain.bucket(item_id) < 80]
    singleton_labels = {
        test_ids[0]: "only tested",
        train_ids[0]: "only trained",
        train_ids[1]: "also trained",
    }
    rows += [
        (item_id, label, vector(rng, label))
        for item_id, label in singleton_labels.items()
    ]
    return [
        (*rows[index], _generate_timestamp(rng)) for index in rng.permutation(len(rows))
    ]


def _generate_write_log(
    rng: np.random.Generator, files: list[tuple], corrupt_content: str | bytes
) -> list[tuple]:
    """Generate a shuffled write log for ``files`` with overwrites, tied timestamps and duplicate rows."""
    writes = [(path, _generate_timestamp(rng), content) for path, content in files]
    hour = timedelta(hours=1)
    writes += [
        (writes[0][0], writes[0][1] + hour, corrupt_content),
        (writes[1][0], writes[1][1] - hour, corrupt_content),
        (writes[2][0], writes[2][1], writes[5][2]),
        *(
            (writes[3][0], _generate_timestamp(rng), writes[6 + n % 3][2])
            for n in range(30)
        ),
    ]
    rows = [(write_id, *entry) for write_id, entry in enumerate(writes, 1)]
    rows += rows[::7] + rows[-1:] * 5
    return [rows[index] for index in rng.permutation(len(rows))]


def _generate_feature_files(
    rng: np.random.Generator, dimension: int, files_per_class: int
) -> list[tuple]:
    files = [
        (
            _make_image_path(label, number) + ".json",
            json.dumps(vector(rng, label, dimension)),
        )
        for label in ("barn owl", "Abel", "k_unit", "Émeu")
        for number in range(3, 3 + files_per_class)
    ]
    valid = json.dumps(vector(rng, "Abel", dimension))
    tail = valid[valid.index(",") :]
    contents = [
        None,
        "",
        " \r\n\t\n",
        "[]",
        valid[1:-1],
        valid[:-9],
        f"{valid[:-1]}, 1]",
        f"1,2\n{valid}",
    ]
    contents += [
        f" \t{valid} \r\n\r\n",
        f"{valid}\nretake",
        valid.replace(", ", ",\n"),
        valid[:-1] + ",]",
    ]
    invalid_tokens = (
        "NaN",
        "Infinity",
        "null",
        "1e999",
        "1.5f",
        "0x10",
        '"1"',
        "",
        "1 2",
        "--1",
        "1e",
        ".",
    )
    contents += [
        f"[{token}{tail}"
        for token in (*invalid_tokens, "+1E-2", ".5", "5.", "-007", "1e-999")
    ]
    files += [(f"odd/Abel_{n}.jpg.json", content) for n, content in enumerate(contents)]
    names = (
        "77.jpg.json",
        "All_1.jpg.json",
        "_Abel_1.jpg.json",
        "owl_1.jpeg.json",
        "a.json",
    )
    files += [
        (name, valid) for name in (*names, "Abel_1.jpg.JSON", "Abel_1.jpg.json.tmp")
    ]
    return _generate_write_log(rng, files, valid[:50])


def _generate_pixels(rng: np.random.Generator, label: str, channels: int) -> np.ndarray:
    shape = (*rng.integers(1, 30, 2), channels)
    pixels = (
        128 + 40 * _generate_centroid(label)[:channels] + 50 * rng.normal(size=shape)
    )
    return pixels.clip(0, 255).astype(np.uint8)


def _generate_image_files(rng: np.random.Generator) -> list[tuple]:
    files = [
        (
            _make_image_path(label, number),
            png(_generate_pixels(rng, label, (3, 3, 4, 3, 1, 3, 2)[number % 7])),
        )
        for label in ("barn owl", "Abel", "k_unit")
        for number in range(14)
    ]
    valid_png = png(_generate_pixels(rng, "Abel", 3))
    files += [
        (f"found/{n}.jpg", png(_generate_pixels(rng, "k_unit", 3))) for n in range(4)
    ]
    files += [
        (name, valid_png)
        for name in ("_Abel_1.jpg", "All_1.jpg", "Abel_2.JPG", "Abel_3.dat")
    ]
    files += [("large/Abel_1.jpg", png(rng.integers(0, 256, (300, 231, 3), np.uint8)))]
    corrupt_contents = (
        None,
        b"",
        b"<p>no photo</p>",
        valid_png[:30],
        b"\xff\xd8\xff\xe0\x00\x10JFIF",
    )
    files += [
        (_make_image_path("Émeu", n), content)
        for n, content in enumerate(corrupt_contents, 1)
    ]
    return _generate_write_log(rng, files, valid_png[:20])


def _generate_decoded_images(rng: np.random.Generator) -> list[tuple]:
    def make_image(origin: str | None, pixels: np.ndarray, **overrides: object) -> dict:
        fields = (origin, *pixels.shape, 16, pixels.tobytes())
        return dict(zip(_IMAGE_TYPE.names, fields)) | overrides

    images = [
        make_image(
            _make_image_path(label, number),
            _generate_pixels(rng, label, (3, 3, 4, 3, 1)[number % 5]),
        )
        for label in ("barn owl", "Abel", "k_unit")
        for number in range(12)
    ]
    valid_pixels = _generate_pixels(rng, "Abel", 3)
    images += [
        make_image(name, valid_pixels)
        for name in (None, "5.jpg", "All_5.jpg", images[0]["origin"])
    ]
    shapes = ((224, 224, 3), (448, 1, 4), (3, 500, 1), (2, 2, 2))
    images += [
        make_image(f"{s}/Abel_1.jpg", rng.integers(0, 256, s, np.uint8)) for s in shapes
    ]
    decode_failure = {"height": -1, "width": -1, "nchannels": -1, "data": b""}
    invalid_cases = [
        decode_failure,
        {"data": None},
        {"data": b"ab"},
        {"height": None},
        {"height": 0, "data": b""},
    ]
    invalid_cases += [{"height": 2**31 - 1, "width": 2**31 - 1, "nchannels": 4}]
    images += [
        None,
        *(
            make_image(images[1]["origin"], valid_pixels, **overrides)
            for overrides in invalid_cases
        ),
    ]
    return list(
        enumerate([*images, make_image("no mode/Abel_1.jpg", valid_pixels, mode=None)])
    )


def _generate_network_layers(rng: np.random.Generator) -> list[tuple]:
    def make_layer(
        name: str, kind: str, kernel_size: int, n_in: int, n_out: int, scale: float = 1
    ) -> tuple:
        if kind.endswith("pool"):
            return name, kind, kernel_size, n_in, n_out, [], []
        weights = (
            rng.normal(size=kernel_size * kernel_size * n_in * n_out)
            * scale
            / kernel_size
            / math.sqrt(n_in)
        )
        return (
            name,
            kind,
            kernel_size,
            n_in,
            n_out,
            weights,
            rng.normal(size=n_out) / 10,
        )

    layers = [
        make_layer("shrink", "mean_pool", 14, 3, 3),
        make_layer("conv1", "conv", 3, 3, 5, scale=0.05),
        make_layer("pool2", "max_pool", 4, 5, 5),
        make_layer("fc1", "dense", 1, 80, 40),
        make_layer("fc2", "dense", 1, 40, DIMENSION),
        make_layer("head", "dense", 1, DIMENSION, 4),
    ]
    return [(layer_no, *row) for layer_no, row in enumerate(layers, 1)][::-1]


def _generate_saved_models(rng: np.random.Generator) -> list[tuple]:
    def generate_weights(label0: str, label1: str) -> list[float]:
        centroids = [
            _generate_centroid(label) - 1.2 if label != "All" else 0
            for label in (label0, label1)
        ]
        return (
            ((centroids[1] - centroids[0] + rng.normal(size=DIMENSION)) / 20)
            .round(4)
            .tolist()
        )

    models = []
    for pair in combinations(("All", "barn owl", "Abel", "k_unit", "Émeu", "ghost"), 2):
        for num_iter in rng.choice([10, 50, 100, 300], rng.integers(1, 9)).tolist():
            labels = rng.permutation(pair).tolist()
            models.append((*labels, num_iter, 1.0, 0.01, generate_weights(*labels)))
    shared_weights = generate_weights("All", "🐈")
    models += [
        ("All", "🐈", 10, 1.0, 0.01, shared_weights),
        ("～", "All", 10, 1.0, 0.01, [-value for value in shared_weights]),
        ("ghost", "phantom", 10, 1.0, 0.01, shared_weights),
        ("Abel", "k_unit", 10, 2.0, 0.01, generate_weights("Abel", "k_unit")),
        ("All", "Abel", 300, 1.0, 0.01, [math.nan] * DIMENSION),
        ("All", "Abel ", 300, 1.0, 0.01, None),
        ("Émeu", "barn owl", 50, 1.0, 0.01, shared_weights[1:]),
    ]
    return [(3 * index, *model) for index, model in enumerate(models, 1)][::-1]
