"""Build a small edge-case test dataset. All values, including the corrupted text, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import append_parquet_file

NAN, INF = math.nan, math.inf
SELECTION_STAGE = "BEST TREES SELECTION MODEL"
START_TIME = datetime(2024, 3, 4, 23, 0, tzinfo=UTC)

STAGES = [
    *[
        "RANDOM FOREST 1",
        "RANDOM FOREST 2",
        "RANDOM FOREST 10",
        "RANDOM FOREST 999999",
        SELECTION_STAGE,
    ],
    *["GENERATION-1", "GENERATION-2", "GENERATION-3", "GENERATION-14", "GENERATION-15"],
    *[
        "GENERATION-0",
        "GENERATION-01",
        "GENERATION-1000000",
        "GENERATION-2\n",
        "GENERATION-٣",
        "generation-1",
    ],
    *["RANDOM FORET 8", " " + SELECTION_STAGE, "", "Ends with="],
]


def build_dataset(data_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "traffic_classes": [
            ("benign", 0, "benign"),
            ("flood", 1, "overload"),
            ("été", 2, "overload"),
        ],
        "labeled_flows": labeled_flows(rng),
        "flow_feed": flow_feed(rng),
        "flow_lines": flow_lines(),
        "pool_nodes": pool_nodes(rng),
        "saved_nodes": saved_nodes(rng),
        "experiment_runs": experiment_runs(),
        "stage_predictions": stage_predictions(rng),
        "run_reports": run_reports(),
        "run_results": run_results(rng),
        "result_lines": result_lines(),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(3):
            append_parquet_file(data_dir, table_name, rows[file_index::3])
    return str(data_dir)


def vector(rng):
    """Generate a feature vector with few distinct values, so that many fall exactly on a split threshold."""
    return [rng.choice([-1.0, -0.0, 0.0, 1.0, 2.0, 1e12]) for _ in range(80)]


def derive_label(features):
    return (features[0] > 0) + 2 * (features[79] > 1)


def make_invalid_vectors():
    prefix = [1.0] * 79
    return [
        None,
        [],
        prefix,
        [*prefix, 1.0, 1.0],
        [None] * 80,
        *([*prefix, last] for last in (None, NAN, INF, -INF)),
    ]


def make_random_tree(rng, depth, position=1):
    """Generate a valid random tree as ``{position: (feature, threshold, prediction)}``."""
    if depth == 0 or (position > 1 and rng.random() < 0.2):
        return {position: (None, None, rng.randrange(4))}
    node = {
        position: (
            rng.choice([0, 0, 1, 79]),
            rng.choice([-0.0, 0.0, 1.0]),
            rng.randrange(4),
        )
    }
    return (
        node
        | make_random_tree(rng, depth - 1, 2 * position)
        | make_random_tree(rng, depth - 1, 2 * position + 1)
    )


def make_edge_case_trees(rng):
    full_tree = {
        position: (position % 3, 0.0, position % 4) for position in range(1, 8)
    }
    full_tree |= {position: (None, None, position % 4) for position in range(8, 16)}

    def drop_nodes(*positions):
        return {
            position: node
            for position, node in full_tree.items()
            if position not in positions
        }

    skewed_tree = {2**level - 1: (level, -5.0, 3) for level in range(1, 31)}
    skewed_tree |= {2**level - 2: (None, None, 1) for level in range(2, 32)} | {
        2**31 - 1: (None, None, 0)
    }
    return [
        full_tree,
        dict(full_tree),
        full_tree | {1: (1, -0.0, 1)},
        {1: (None, None, 0)},
        {1: (None, 0.0, 0)},
        {1: (0, None, 0)},
        full_tree | {1: (0, None, 0)},
        full_tree | {3: (None, 1.0, 13)},
        drop_nodes(1),
        drop_nodes(2),
        drop_nodes(3, 6, 7, 12, 13, 14, 15),
        drop_nodes(5),
        drop_nodes(15),
        full_tree | {2**20: (None, None, 2)},
        skewed_tree,
        *(make_random_tree(rng, 3) for _ in range(9)),
    ]


def labeled_flows(rng):
    valid_vectors = [vector(rng) for _ in range(150)]
    examples = [
        (features, derive_label(features))
        for features in [*valid_vectors, *[valid_vectors[0]] * 30]
    ]
    examples += [(valid_vectors[1], label) for label in (None, -1, 13, 14)]
    examples += [(features, 0) for features in make_invalid_vectors()]
    return [
        (
            flow_id,
            rng.choice(["a", "a", "b", "A ", "", None]),
            rng.choice([START_TIME, None]),
            *example,
        )
        for flow_id, example in enumerate(examples, -2)
    ]


def flow_feed(rng):
    class_names = [
        "benign",
        " Benign  ",
        "FLOOD",
        "ÉTÉ",
        "ete",
        "\tbenign",
        "",
        "  ",
        None,
        "ｚ",
        "𝐚",
    ]
    start_times = [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)]
    start_times += [
        START_TIME + timedelta(microseconds=micros)
        for micros in (0, 1800 * 10**6, 3600 * 10**6 - 1, 3600 * 10**6)
    ]
    delays = [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(days=400),
        timedelta(hours=-1),
    ]
    rows = []
    for flow_id, features in enumerate(
        [*(vector(rng) for _ in range(120)), *make_invalid_vectors() * 2]
    ):
        started_at = rng.choice(start_times)
        exported_at = (started_at or START_TIME) + rng.choice(delays)
        rows.append(
            (
                flow_id,
                rng.choice(["a", "b", None]),
                started_at,
                exported_at,
                features,
                rng.choice(class_names),
            )
        )
    return [*rows, *[rows[0]] * 70, *rows[100:]]


def flow_lines():
    def make_line(first_value="1", label="2", width=80):
        return ",".join([first_value, *["0.1"] * (width - 1), label])

    valid_numbers = [
        "5.",
        ".5",
        "+1e3",
        " -2.5E-3 ",
        "007",
        "1e308",
        "1e-999",
        "9" * 150,
        "0.1234567890123456789012345",
    ]
    invalid_numbers = [
        "",
        " ",
        ".",
        "1e",
        "e5",
        "1 2",
        "--1",
        "1d",
        "0x1p3",
        "1_0",
        '"1"',
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
    ]
    invalid_numbers += ["１", "\t1", "1\N{NO-BREAK SPACE}", "1\N{LINE SEPARATOR}"]
    labels = ["3.0", " 13 ", "-0", "1e1", "+1", "14", "-1", "0.5", "1e300", "benign"]
    files = {
        "mixed.csv": [
            "\N{BYTE ORDER MARK}a,b,label",
            *map(make_line, valid_numbers + invalid_numbers),
            *(make_line(label=label) for label in labels + invalid_numbers),
            *[
                "",
                "   ",
                ",",
                "," * 80,
                "a,b,label",
                make_line() + ",",
                make_line() * 300,
                make_line(width=79),
                make_line(width=81),
            ],
        ],
        "numeric header.csv": [make_line(), make_line(), make_line()],
        "header only+.csv": [""],
    }
    return [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    ]


def pool_nodes(rng):
    trees = make_edge_case_trees(rng)
    tree_numbers = [*range(0, 3 * len(trees) - 3, 3), 999_999]
    return [
        (
            tree_no,
            [9, 2, 5][index % 2 + (index > 0)] if position == 1 else 77,
            position,
            *node,
        )
        for index, (tree_no, tree) in enumerate(zip(tree_numbers, trees))
        for position, node in tree.items()
    ]


def saved_nodes(rng):
    trees_by_run = {
        1: make_edge_case_trees(rng),
        -2: [make_random_tree(rng, 2) for _ in range(2)],
        3: [make_random_tree(rng, 3)],
        4: [{2: (None, None, 1)}],
        2**40: [make_random_tree(rng, 4) for _ in range(5)],
    }
    return [
        (run_id, 2 * index, position, *node)
        for run_id, trees in trees_by_run.items()
        for index, tree in enumerate(trees)
        for position, node in tree.items()
    ]


def experiment_runs():
    defaults = dict(
        algo=' "quoted", with comma ',
        num_classes=14,
        num_trees=5,
        num_forests=2,
        impurity="gini",
        max_depth=4,
        max_bins=100,
        in_file="in",
        out_name="shared",
        generations=2,
        feature_subset="auto",
        training_split=70.0,
    )
    overrides = [
        {},
        {"generations": 0},
        {"num_forests": 1},
        {"generations": 15},
        {"out_name": "Shared"},
    ]
    overrides += [
        {"num_trees": 10},
        {"impurity": "entropy"},
        {"max_depth": 30},
        {"max_depth": 0},
        {},
        {},
    ]
    overrides += [{name: None} for name in defaults] + [dict.fromkeys(defaults)]
    overrides += [
        {"training_split": split} for split in (0.0, -0.0, 100.0, NAN, INF, 0.001)
    ]
    overrides += [
        {"out_name": ""},
        {"out_name": ""},
        {"in_file": ""},
        {"in_file": " "},
        {"impurity": "Gini"},
    ]
    overrides += [
        {"num_classes": 1, "max_depth": 31, "max_bins": 1},
        {"num_forests": 0},
        {"generations": -1},
    ]
    return [
        (
            run_id,
            START_TIME - timedelta(days=run_id % 3),
            *(defaults | override).values(),
        )
        for run_id, override in enumerate(overrides, 1)
    ]


def stage_predictions(rng):
    labels = [0, 0, 0, 1, 2, 3, None, -1, 70]
    rows = [
        (run_id, stage, flow_id, rng.choice(labels), rng.choice([*labels, 5]))
        for run_id, stages in {
            1: STAGES,
            -2: STAGES[:5],
            2**40: STAGES[5:8],
            4: STAGES[:2],
        }.items()
        for stage in stages
        for flow_id in range(-2, 210, 5)
        if rng.random() < 0.9
    ]
    rows += [
        (3, stage, flow_id, 1, flow_id % 2)
        for stage in STAGES[4:7]
        for flow_id in range(4)
    ]
    rows += [
        (3, "GENERATION-9", 1, None, 1),
        (5, SELECTION_STAGE, 1, 2, 2),
        (5, "GENERATION-7", 2, 2, 0),
    ]
    return [*rows, *rows[:40], *[rows[-1]] * 400]


def format_report_block(
    stage, accuracy="0.9", matrix=("8.0  1.0  ", "0.0  1.2E1"), recall="0.5"
):
    class_metric_lines = [
        f"{metric}({label}.0)={recall if metric == 'Recall' else '4.2E-4'}"
        for metric in ("Precision", "Recall", "FPR", "F1-Score")
        for label in (3, 0)
    ]
    lines = [f"Name={stage}", "", "TrainingTime=1.5", "TestingTime= 2e-3 "]
    lines += [
        "Confusion matrix (predicted classes are in columns):",
        *matrix,
        f"Accuracy={accuracy}",
        *class_metric_lines,
    ]
    lines += [
        "WeightedPrecision=0.8",
        "WeightedRecall=0,7",
        "WeightedF1Score=.6",
        "WeightedFalsePositiveRate=NaN",
    ]
    return "".join(line + "\n" for line in lines)


def run_reports():
    full_report = "".join(
        format_report_block(stage) for stage in STAGES if "\n" not in stage
    )
    matrices = [
        ("1.0 ...", "... (14 total)"),
        ("1.5 2.0", "-1.0 3.0 4.0"),
        ("", " 7 1e999"),
        ("1\t2", "2.0x 1"),
    ]
    matrices += [("1.0",), ("1", "2", "3")]
    recalls = ["0", ".49", ".51", ".52", "1"]
    precision_lines = "Precision(1.0)=1\nPrecision(2.0)=\n"
    bodies = [
        (1, full_report),
        (1, full_report.replace("0.9", "0.7").replace("\n", "\r\n")),
        (
            2,
            "noise\nAccuracy=0.1\n"
            + full_report
            + full_report.replace("0.9", "0.2")[:-3],
        ),
        (3, full_report[: full_report.index("Accuracy=0.9") + 11]),
        (4, format_report_block(SELECTION_STAGE)),
        (4, None),
        (5, ""),
        (6, "Name=cut off"),
        (
            7,
            "Name=\nName=GENERATION-1\r\r\nAccuracy=x\nAccuracy=0.5\n Name=indented\nTrainingTime=1e999\n",
        ),
        (
            8,
            "Name=GENERATION-15\nRecall(007.0)=oops\nRecall(7.0)=0.1\nFPR(1234567890.0)=1\nFPR(9.0)=1\nFPR(8.5)=1\n",
        ),
        (
            9,
            "".join(
                format_report_block("GENERATION-x", matrix=matrix)
                for matrix in matrices
            ),
        ),
        (
            10,
            "Name=é\nAccuracy=1\nConfusion matrix\nConfusion matrix\n5\nAccuracy=2\n"
            + precision_lines * 2,
        ),
        *(
            (run_id, format_report_block("GENERATION-15", recall=recall))
            for run_id, recall in enumerate(recalls, 900)
        ),
    ]
    rows = [
        (report_id, run_id, START_TIME, body)
        for report_id, (run_id, body) in enumerate(bodies)
    ]
    return [
        *rows,
        (
            100,
            1,
            START_TIME - timedelta(days=9),
            format_report_block(SELECTION_STAGE, "0.3")
            + format_report_block("old only"),
        ),
    ]


def run_results(rng):
    accuracies = [
        0.9,
        0.9,
        0.91,
        0.92,
        0.93,
        0.94,
        0.945,
        0.5,
        93.0,
        0.0,
        None,
        NAN,
        INF,
        -INF,
    ]
    rows = [
        (
            run_id,
            stage,
            ["x", "X", "a, b", "", None][run_id % 5],
            [5, 100, 20, None][run_id % 4] if rng.random() < 0.97 else 7,
            [2, 10, None][run_id % 3],
            [70.0, 70.0, 0.5, None, NAN][run_id % 5],
            rng.choice(accuracies),
        )
        for run_id in range(1, 40)
        for stage in [*STAGES, *STAGES[4:6], None]
        if rng.random() < 0.85
    ]
    return [*rows, *[(1, "GENERATION-1", "x", 5, 2, 70.0, 0.9)] * 300]


def result_lines():
    header = "Name,Algo,NumTrees,NumForests,TrainingSplit,Accuracy"
    files = {
        "plain.csv": [
            header,
            'GENERATION-1,"a, ""b""",10.0,1e+02, 70 ,.5',
            '" padded ","",NA,"NA","7e1",1e999',
            'x,"""",7.5,2147483648,abc,NaN',
            "x,na,-2147483648,0x10,1d,",
            *["", " ", header, ",,,,,", "a,b,1,2,3", "a,b,1,2,3,4,5"],
            *['a,b"c,1,2,3,4', '"a"x,b,1,2,3,4', '"a,b,1,2,3,4'],
            'a,"' + 'long "" ' * 20_000 + '",1,2,3,4',
        ],
        "other.csv": [
            '"Accuracy",extra,"Name",Name,name',
            "0.9,x,first,second,third",
            "Accuracy,extra,Name,Name,name",
        ],
        "bad header.csv": ['Name,"Algo', "a,b"],
        "header only.csv": [header],
    }
    return [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    ]
