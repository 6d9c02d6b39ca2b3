"""Growing text files as a stream, against reading each file at the end; all lines are made up for the tests."""

import random

from keyflow.plans import stream_jobs
from keyflow.session import run_folder
from keyflow.sources.growing_files import _Reader


def test_appended_lines_arrive_once(spark, tmp_path):
    rng = random.Random(4)
    texts = {f"{name}.log": "".join(rng.choice(["hello the\n", "\n", "Été 日本\r\n", "a  b c\n", "x" * 50 + "\n"]) for _ in range(60)).encode()
             for name in ("a", "deep/b", "late/c")}
    texts["deep/b.log"] += b"no end yet"
    run, written = run_folder(spark, "followed"), dict.fromkeys(texts, 0)
    for step in range(4):
        for name, data in texts.items():
            if name.startswith("late") and step < 2:
                continue
            end = len(data) if step == 3 else rng.randrange(written[name], len(data))
            path = tmp_path / name
            path.parent.mkdir(exist_ok=True)
            with path.open("ab") as file:
                file.write(data[written[name]:end])
            written[name] = end
        got = stream_jobs.follow_log_files(spark, str(tmp_path), run=run)
    want, words = set(), {}
    for name, data in texts.items():
        at = 0
        for number, line in enumerate(data.split(b"\n")[:-1], 1):
            want.add((name, number, at, line.decode()))
            at += len(line) + 1
            for word in line.decode().split():
                words[word] = words.get(word, 0) + 1
    rows = [tuple(row) for row in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert {row.word: row.n for row in stream_jobs.followed_words(spark, run).collect()} == words


def test_blocks_share_out_the_lines_of_a_file(tmp_path):
    data = b"".join(b"%d" % i * (i % 7) + b"\n" for i in range(200))
    (tmp_path / "one.log").write_bytes(data + b"open")
    for block, chunk in ((1, 3), (10, 4), (17, 1000), (1 << 20, 5)):
        reader = _Reader({"path": str(tmp_path), "blockBytes": str(block), "chunkBytes": str(chunk)})
        end = reader.latestOffset()
        assert end == {"one.log": len(data)}
        for start in ({}, {"one.log": data.index(b"\n", 300) + 1}):
            lines = [row for part in reader.partitions(start, end) for batch in reader.read(part) for row in batch.to_pylist()]
            assert b"".join(row["line"].encode() + b"\n" for row in lines) == data[start.get("one.log", 0):]
            assert all(data[row["start_byte"]:].startswith(row["line"].encode() + b"\n") for row in lines)


def test_small_files_share_tasks(tmp_path):
    for n in range(500):
        (tmp_path / f"{n}.log").write_text(f"line of {n}\n" * (n % 5 + 1))
    reader = _Reader({"path": str(tmp_path)})
    parts = reader.partitions({}, reader.latestOffset())
    assert 30 < len(parts) <= 65
    lines = [row["line"] for part in parts for batch in reader.read(part) for row in batch.to_pylist()]
    assert sorted(lines) == sorted(f"line of {n}" for n in range(500) for _ in range(n % 5 + 1))
