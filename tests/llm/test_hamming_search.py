import random

from tabreg.llm.hamming_search import nearest_codes, sign_codes


def test_matches_comparison_with_all_codes(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(63) for _ in range(5)]
    rows = [(i, draw.choice(centres) ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(12)))) for i in range(600)]
    rows = [(i, c & (2**63 - 1)) for i, c in rows] + [(1000 + i, centres[0]) for i in range(50)] + [(2000, None)]
    codes = spark.createDataFrame([(i, None if c is None else [c]) for i, c in rows], "id long, code array<long>")
    queries = codes.where("id % 50 = 0")
    got = {(r["query_id"], r["rank"]): (r["distance"], r["id"]) for r in nearest_codes(codes, queries, 7).collect()}
    known = [(i, c) for i, c in rows if c is not None]
    wanted = {}
    for query, code in known:
        if query % 50 == 0:
            best = sorted(((code ^ c).bit_count(), i) for i, c in known)[:7]
            wanted |= {(query, place + 1): found for place, found in enumerate(best)}
    assert got == wanted


def test_few_or_no_codes(spark):
    codes = spark.createDataFrame([(1, [5]), (2, [5]), (3, [-1])], "id long, code array<long>")
    assert nearest_codes(codes, codes.where("id = 1"), 10).count() == 3
    assert nearest_codes(codes.limit(0), codes, 10).count() == 0


def test_sign_codes(spark):
    vectors = spark.createDataFrame([(1, [0.5, -1.0, 2.0]), (2, None), (3, [None, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, sign_codes(vectors).collect())) == [(1, [5]), (3, [2])]


def test_vectors_of_any_length_are_found(spark):
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(150)] for _ in range(4)]
    rows = [(i, [x if draw.random() < 0.95 else -x for x in draw.choice(centres)][:150 - i % 3 * 30]) for i in range(200)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r["query_id"], r["rank"]): (r["distance"], r["id"]) for r in nearest_codes(codes, codes.where("id % 50 = 0"), 5).collect()}
    signs = {i: sum(1 << place for place, x in enumerate(vector) if x > 0) for i, vector in rows}
    assert got == {(query, place + 1): found for query in range(0, 200, 50) for place, found in enumerate(
        sorted(((signs[query] ^ c).bit_count(), i) for i, c in signs.items())[:5])}


def test_repeated_rows_count_once(spark):
    rows = [(1, [7])] * 5 + [(1, [6]), (1, [-9]), (2, [5]), (3, [-1]), (4, [0])] * 2 + [(None, [7])]
    codes = spark.createDataFrame([(*row, 0, "x", [1]) for row in rows],
                                  "id long, code array<long>, distance int, query string, ids array<int>")
    got = [(r["query_id"], r["rank"], r["id"], r["distance"]) for r in nearest_codes(codes, codes.where("id = 4"), 3).collect()]
    assert sorted(got) == [(4, 1, 4, 0), (4, 2, 1, 2), (4, 3, 2, 2)]
    assert nearest_codes(codes.where("id = 4"), codes.where("id = 4"), 3).count() == 1
    assert [r["id"] for r in nearest_codes(codes, codes.where("code = array(7L)"), 10).orderBy("rank").collect()] == [1, 1, 2, 4, 1, 3]
