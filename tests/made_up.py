"""Small test tables covering edge cases. All data, including corrupt files and messages, is synthetic."""

from __future__ import annotations

import json
import random
import struct
import zlib
from base64 import b64encode, encodebytes
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tests import by_hand

CLASSES = [
    (0, "Bore 10"),
    (1, "Bore 20"),
    (2, "BORE20"),
    (3, "Bore 40"),
    (6, "Unused"),
    (7, "background"),
]
MODELS = ["alpha", "Beta", "gamma"]
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_FOLDERS = (
    ["train/images"] * 4
    + ["valid/images"] * 2
    + ["test/images", "type/Bore 10", "type/Bore 20", "type/Bore 40"]
)
_EDGE_CASE_PATHS = [
    "train/images/_hidden.png",
    "train/images/.dot.jpeg",
    "train/images/a+b %20c.v1.JPG",
    "train/images/twin.png",
    "train/images/twin.bmp",
    "train/images/old/deep.png",
    "train/images/note.png.tmp",
    "train/images/line\u2028break.png",
    "train/images/trailing.png\n",
    "Train/images/case.png",
    "valid/images/ống.PNG",
    "valid/stray.png",
    "type/loose.png",
    "type/bore10/respelled.png",
    "type/Bore 10 /spaced.png",
    "type/Bore\u00a010/other_space.png",
    "type/BORE20/ambiguous.png",
    "type/Bore 20/nested/deep.Bmp",
    "type/Bore 10/\U0001f600.png",
    "type/Bore 10/\uff21.png",
    "type/background/none.png",
    "type/unsorted/x.png",
    "loose.png",
    "png",
]
_EDGE_CASE_LABEL_LINES = [
    "",
    "# a comment",
    "1.0 0.5 0.5 0.1 0.1",
    "+1 .5 5e-1 1.E-1 +0.1",
    "\t01\t0.5  0.5 0.2 0.2 ",
    "-1 0.5 0.5 0.1 0.1",
    "7 0.5 0.5 0.3 0.3",
    "12 0.5 0.5 0.1",
    "0",
    "0 0,5 0,5 0,1 0,1",
    "0 0.5 0.5 0.1 0.1 0.9",
    "1 nan 0.5 0.1 0.1",
    "1 0.5 -1e999 0.1 0.1",
    "1 0.5d 0x1p-1 0.1 0.1",
    "3 1e300 0.5 0.1 0.1",
    "3 0.5 0.5 -0.2 0.2",
    "0\u00a00.5 0.5 0.1 0.1",
    "0 0.5 0.5 0.1 0.1\u2028",
    "\ufeff0 0.5 0.5 0.1 0.1",
    "1234567890 0.5 0.5 0.1 0.1",
]
_EDGE_CASE_BOXES = [
    (None, 0.9, 5, 5, 4, 4),
    (0, None, 5, 5, 4, 4),
    (0, nan, 5, 5, 4, 4),
    (0, 0.9, None, 5, 4, 4),
    (0, 0.9, 5, 5, inf, 4),
    (0, 0.9, 2e6, 5, 4, 4),
    (0, 0.625, 1, 10, 5, 5),
    (1, 0.875, 9, 9, 0, 6),
    (1, 1.0, 9, 9, -6, -6),
    (9, 1.5, 1e6, -1e6, 1e6, 1e6),
    (7, 0.5, 0, 0, 900, 700),
    (3, -0.2, 5, 5, 4, 4),
]


def png(picture, filters=(0,), colour_type=2) -> bytes:
    """Encode a BGR image as PNG, cycling through ``filters`` for successive scanlines."""
    to_samples = {
        0: lambda p: [p[1]],
        2: lambda p: p[::-1],
        6: lambda p: [*p[::-1], 77],
    }[colour_type]
    n_channels = len(to_samples((0, 0, 0)))
    raw = bytearray()
    prev_line = [0] * (len(picture[0]) + 1) * n_channels
    for y, row in enumerate(picture):
        line, filter_type = [0] * n_channels + [
            value for pixel in row for value in to_samples(pixel)
        ], filters[y % len(filters)]
        predictions = [
            by_hand.png_predictor(filter_type, *neighbours)
            for neighbours in zip(line, prev_line[n_channels:], prev_line)
        ]
        raw += bytes(
            [
                filter_type,
                *(
                    (value - prediction) % 256
                    for value, prediction in zip(line[n_channels:], predictions)
                ),
            ]
        )
        prev_line = line
    header = struct.pack(
        ">IIBBBBB", len(picture[0]), len(picture), 8, colour_type, 0, 0, 0
    )
    data = zlib.compress(raw)
    return build_png_from_chunks(
        b"IHDR" + header,
        b"tEXtTitle\0test",
        b"IDAT" + data[:5],
        b"IDAT" + data[5:],
        b"IEND",
    )


def build_png_from_chunks(*chunks: bytes) -> bytes:
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def bmp(picture, top_down=False) -> bytes:
    width, height = len(picture[0]), len(picture)
    rows = [
        bytes(value for pixel in row for value in pixel) + bytes(-3 * width % 4)
        for row in picture
    ]
    body = b"".join(rows if top_down else reversed(rows))
    header = struct.pack(
        "<IIIIiiHH",
        54 + len(body),
        0,
        54,
        40,
        width,
        -height if top_down else height,
        1,
        24,
    )
    return b"BM" + header + bytes(24) + body


def generate_scene(rng: random.Random, width: int, height: int, class_id: int):
    """Return a dark, noisy image of coloured pipe caps, along with each cap's class ID, centre and diameter."""
    picture = [
        [tuple(rng.randrange(30, 45) for _ in range(3)) for _ in range(width)]
        for _ in range(height)
    ]
    centres = [
        (x, y)
        for x in range(7, width - 3, 14)
        for y in range(7, height - 3, 14)
        if rng.random() < 0.8
    ]
    caps = [
        (class_id if rng.random() < 0.85 else 2, x, y, rng.choice([8, 11, 12]))
        for x, y in centres
    ]
    for cap_class_id, cx, cy, diameter in caps:
        colour = tuple(
            rng.randrange(190, 250) if (cap_class_id + 1) >> bit & 1 else 60
            for bit in range(3)
        )
        for y in range(height):
            for x in range(width):
                if (x + 0.5 - cx) ** 2 + (y + 0.5 - cy) ** 2 <= diameter**2 / 4:
                    picture[y][x] = colour
    return picture, caps


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    paths = [
        f"{rng.choice(_FOLDERS)}/shot{index % 30}.png" for index in range(48)
    ] + _EDGE_CASE_PATHS
    sizes = [(1, 1), (1, 9), (13, 1), (2, 3), (16, 8), (8, 11), (270, 14)]
    sizes += [(rng.randrange(16, 46), rng.randrange(14, 34)) for _ in paths]
    images, labels, scenes = [], {}, {}
    for image_id, (path, (width, height)) in enumerate(zip(paths, sizes), 1):
        dataset = "yard" if image_id <= 30 or path in _EDGE_CASE_PATHS else "quay 7"
        picture, caps = generate_scene(
            rng, width, height, 1 if "20" in path else 3 if "40" in path else 0
        )
        images.append(
            (
                image_id,
                dataset,
                path,
                START_TIME + timedelta(hours=3 * image_id),
                _file(image_id, picture),
            )
        )
        scenes[image_id] = (dataset, path, width, height, caps)
        lines = [
            f"{class_id} {x / width} {y / height} {d / width} {d / height}"
            for class_id, x, y, d in caps
        ]
        lines += (
            _EDGE_CASE_LABEL_LINES
            if image_id % 9 == 0
            else lines[:1] * 55 if image_id % 10 == 0 else []
        )
        if image_id % 13:
            text = rng.choice(["\n", "\r\n", "\r"]).join(lines)
            labels[dataset, by_hand.label_path(path)] = (
                None if image_id % 17 == 0 else text
            )
    labels["yard", "train/labels/orphan.TXT"] = "\n".join(_EDGE_CASE_LABEL_LINES) + "\n"
    calls, detections = _calls(rng, scenes)
    return {
        "pipe_classes": CLASSES,
        "image_files": images,
        "label_files": [(*key, text) for key, text in labels.items()],
        "coco_files": _coco_files(scenes),
        "count_requests": _generate_requests(
            rng, [row[-1] for row in images if row[-1] is not None][5:30]
        ),
        "detector_calls": calls,
        "detections": detections,
        "cascade_outputs": [
            _generate_cascade_output(rng, image_id, *scene[2:])
            for image_id, scene in scenes.items()
        ],
        "softmax_maps": [
            _generate_softmax_map(rng, image_id, *scene[2:4])
            for image_id, scene in scenes.items()
        ],
        "training_logs": _generate_training_logs(rng),
        "segmenter_epochs": _generate_segmenter_epochs(rng),
    }


def _file(image_id: int, picture) -> bytes | None:
    valid_png = png(picture)
    bad_crc_png = valid_png.replace(b"test", b"tesT")
    corrupt_files = {
        11: None,
        22: b"",
        29: valid_png[:-5],
        33: b"<html>",
        37: bmp(picture)[:-1],
        41: bad_crc_png,
    }
    if image_id in corrupt_files:
        return corrupt_files[image_id]
    if image_id % 4 == 0:
        return bmp(picture, top_down=image_id % 8 == 0)
    return png(
        picture,
        [(0, 1, 2, 3, 4), (2, 1, 2, 0), (4,)][image_id % 3],
        [2, 2, 6, 2, 2, 2, 0][image_id % 7],
    )


def _generate_candidate_boxes(rng: random.Random, caps) -> list[tuple]:
    boxes = [
        (
            class_id if rng.random() < 0.9 else 3,
            rng.choice([0.3, 0.34, 0.8, 0.8, rng.random()]),
            x + rng.random(),
            y,
            d,
            d,
        )
        for class_id, x, y, d in caps
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    return boxes + rng.sample(_EDGE_CASE_BOXES, rng.choice([0, 0, 3]))


def _calls(rng: random.Random, scenes) -> tuple[list[tuple], list[tuple]]:
    calls = [(999, 999, "idle", START_TIME, 0, 0)]
    detections = []
    for call_id in range(1, 260):
        image_id = rng.choice([8, *rng.sample(sorted(scenes), 4)])
        _, _, width, height, caps = scenes[image_id]
        boxes = _generate_candidate_boxes(rng, caps)
        if call_id in (50, 51):
            boxes = [(0, 0.9, 10, 10, 8, 8)] * call_id
        if call_id == 52:
            boxes = [
                (0, 0.5, 20 * (n % 30) + n // 45, 40 * (n // 30), 10, 10)
                for n in range(90)
            ]
        if call_id % 40:
            model = rng.choice(MODELS)
            called_at = START_TIME + timedelta(hours=rng.randrange(0, 70, 5))
            calls.append((call_id, image_id, model, called_at, width, height))
        detections += [
            (call_id, box_no, image_id, *box) for box_no, box in enumerate(boxes)
        ]
    detections += rng.choices(detections, k=80)
    rng.shuffle(detections)
    return calls, detections


def _generate_cascade_output(
    rng: random.Random, image_id: int, width: int, height: int, caps
) -> tuple:
    map_size = rng.choice([1, 7, 16, 50])
    cells = [
        ((x + 0.5) * width / map_size, (y + 0.5) * height / map_size)
        for y in range(map_size)
        for x in range(map_size)
    ]
    noise = [0.1] * 300 + [0.4, nan, None] * 10 + [0.41, inf]
    probs = [
        (
            0.9
            if any(abs(x - cap[1]) + abs(y - cap[2]) < 5 for cap in caps[1:])
            else rng.choice(noise)
        )
        for x, y in cells
    ]
    probs = {14: None, 15: probs[1:], 16: [0.4] * len(probs)}.get(image_id, probs)
    boxes = {18: None, 19: [], 20: [None, *_EDGE_CASE_BOXES]}.get(
        image_id, _generate_candidate_boxes(rng, caps)
    )
    return (
        image_id,
        {21: 0, 23: width * 9}.get(image_id, width),
        height,
        map_size,
        probs,
        boxes,
    )


def _generate_softmax_map(
    rng: random.Random, image_id: int, width: int, height: int
) -> tuple:
    probs = [rng.choice([0, 0.125, 0.5, rng.random()]) for _ in range(8 * 6 * 6)]
    edge_cases = {
        8: None,
        9: probs[1:],
        10: [nan, *probs[1:]],
        12: [None, *probs[1:]],
        14: [inf, *probs[1:]],
    }
    return image_id, width, height, 6, edge_cases.get(image_id, probs)


def _coco_files(scenes) -> list[tuple]:
    documents = []
    for dataset, split in [("yard", "train"), ("yard", "valid"), ("quay 7", "train")]:
        split_scenes = {
            image_id: scene
            for image_id, scene in scenes.items()
            if scene[0] == dataset and scene[1].startswith(split)
        }
        first_id, *_, last_id = split_scenes
        images = [
            {"id": last_id, "file_name": "replaced.png"},
            {"id": 900, "file_name": "x.png"},
            {"id": 900},
            None,
            {},
        ]
        images += [
            {"id": image_id, "file_name": scene[1].split("/")[-1]}
            for image_id, scene in split_scenes.items()
        ]
        edge_case_boxes = [
            None,
            [],
            [1, 2],
            [1, 2, 3, None],
            ["1", 2, 3, 4],
            [1, 2, 3, 4, 5],
            [2e6, 0, 1, 1],
            "wide",
        ]
        edge_case_boxes += [[0.5, 1.5, 3, 3], [-4.5, -3, 9, 9], [9, 9, -4, -4]]
        annotations = [
            {"image_id": last_id, "category_id": 4, "bbox": box}
            for box in edge_case_boxes
        ] + [None, 5]
        annotations += [
            {"image_id": first_id, "category_id": c, "bbox": [0, 0, 5, 5]}
            for c in (None, 7, -1, "1", 1.5, 6)
        ]
        annotations += [
            {"image_id": image_id, "category_id": 1, "bbox": [0, 0, 5, 5]}
            for image_id in (None, 900, 901)
        ]
        annotations += [
            {
                "id": 1,
                "image_id": image_id,
                "category_id": class_id,
                "bbox": [x - d / 2, y - d / 2, d, d],
            }
            for image_id, scene in split_scenes.items()
            for class_id, x, y, d in scene[4]
        ]
        documents.append(
            (
                dataset,
                split,
                {"annotations": annotations, "info": {"images": 1}, "images": images},
            )
        )
    rows = [
        (dataset, split, json.dumps(body, indent=split == "valid" or None))
        for dataset, split, body in documents
    ]
    valid_json = rows[0][2]
    edge_cases = [
        valid_json,
        None,
        "",
        valid_json[:-9],
        valid_json + " x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    edge_cases += [
        '{"images": [{"id": 1}]}',
        '{"images": [], "annotations": []}',
        '{"images": {}, "annotations": []}',
    ]
    return [
        (coco_id, *row)
        for coco_id, row in enumerate(
            rows + [("yard", "train", text) for text in edge_cases]
        )
    ]


def _generate_requests(rng: random.Random, files: list[bytes]) -> list[tuple]:
    valid_b64 = next(
        text for file in files if (text := b64encode(file).decode()).endswith("=")
    )
    values = [b64encode(file).decode() for file in files] + [
        encodebytes(files[3]).decode()
    ]
    values += [None, 1234, "1234", True, [valid_b64], {"image": valid_b64}]
    values += ["", "a", "YWJj", "====", "YQ==YQ==", "ống \U0001f600"]
    values += [
        valid_b64.rstrip("="),
        f"{valid_b64[:9]}*é {valid_b64[9:]}",
        "data:image/png;base64",
        f"DATA:image/png;base64,{valid_b64}",
    ]
    values += [
        f"data:image/png;base64,{valid_b64}",
        f"data:image/jpeg;base64,{valid_b64},tail",
    ]
    valid_json = json.dumps({"image": valid_b64})
    texts = [json.dumps({"image": value}) for value in values] + [
        valid_json.replace("/", "\\/"),
        f" \r\n\t{valid_json}\n",
    ]
    texts += ["", " ", "5", "null", '"image"', '["image"]']
    texts += ["{}", '{"Image": ""}', '{"body": {"image": ""}}', "{'image': ''}"]
    texts += [
        '{"image": "",}',
        '{"image": NaN}',
        '{"image": "a\nb"}',
        '{"image": "a\n}',
        '{"a": 01, "image": ""}',
    ]
    texts += [
        valid_json[:-3],
        valid_json + "]",
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},1",
        "\ufeff" + valid_json,
        f"[{valid_json}]",
    ]
    texts += [
        f'{{"image": "", "\\u0069mage": "{valid_b64}"}}',
        f'{{"image": "{valid_b64}", "image": null}}',
    ]
    payloads = [text.encode() for text in texts] + [None, b'{"image": "\xff"}']
    records = []
    for index, value in enumerate(payloads):
        key = rng.choice([None, "", "retry", "0-1", f"key{index}"])
        records.append(
            (
                *divmod(index, 3),
                key,
                START_TIME + timedelta(minutes=rng.randrange(0, 300, 20)),
                value,
            )
        )
    return records + rng.choices(records, k=12)


def _generate_training_logs(rng: random.Random) -> list[tuple]:
    def build_line(epoch, score) -> str:
        metric_values = [
            "nan",
            "inf",
            "",
            " 1e-3 ",
            "-.5",
            "1e999",
            "1d",
            "\t1",
            *["0.25"] * 20,
        ]
        fields = [
            epoch,
            rng.choice(["", *[str(rng.uniform(9, 11) * int(epoch))] * 9]),
            *rng.choices(metric_values, k=13),
        ]
        return ",".join(map(str, [*fields[:8], score, *fields[9:]]))

    header = "epoch" + ",name" * 14
    runs = [
        [
            build_line(epoch, min(epoch, 20) / 100 + (epoch > 140))
            for epoch in range(1, 150)
        ],
        [
            build_line(epoch, rng.choice(["nan", 0.1, 0.2, 0.3]))
            for epoch in [0, 1, 2, 3, 5, 6, 110, 111]
        ]
        + ["7,1.5,0."],
        [
            build_line(epoch, rng.random()) if epoch else header
            for epoch in (1, 2, 3, None, " 02 ", 3, 4)
        ],
        [build_line(epoch, "") for epoch in (2, 300)]
        + [build_line("+4", 1), build_line(1234567890, 1), build_line(5, 1) + ",1"],
        [
            build_line(1, 0.3),
            build_line(101, 0.4),
            build_line(200, 0.4),
            build_line(201, ""),
        ],
        [build_line(1, 0.4)],
        [],
    ]
    texts = [
        ["\r\n", "\n"][run_index % 2].join([header, *lines, ""])
        for run_index, lines in enumerate(runs)
    ]
    return list(enumerate([None, *texts]))


def _generate_segmenter_epochs(rng: random.Random) -> list[tuple]:
    rows = [
        (
            run_id,
            epoch,
            START_TIME - timedelta(minutes=epoch),
            1.0,
            0.5,
            rng.choice([None, nan, inf, -inf, *losses]),
            0.5,
        )
        for run_id, losses in enumerate(
            [[], [0.5], [0.2, 0.2, 0.3, 0.4, 0.5], [0.2, 0.9, 0.8, 0.7, 0.6]]
        )
        for epoch in rng.sample(range(1, 20), 15)
    ]
    return rows + rng.choices(rows, k=9)
