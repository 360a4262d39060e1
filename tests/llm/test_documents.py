"""Operators on texts against plain Python versions, with odd rows: nulls, blanks, repeats and long texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashscope.llm import jobs
from crashscope.llm.licenses import labels, scan_licenses
from crashscope.llm.packing import pack_documents
from crashscope.llm.quality import RULES, fit_votes, judge_quality
from crashscope.llm.sharding import assign_shards, best_fit_decreasing
from crashscope.llm.simhash import drop_near_duplicates, near_duplicate_groups
from crashscope.llm.token_counts import UnigramCounter

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, copy int, quality string, shard string, licenses int, piece int, _row int"


def made_up_texts() -> list[str | None]:
    """Invented documents: ordinary, near copies, repeated lines, other scripts, blanks and nulls."""
    draw = random.Random(7)
    words = ["the", "of", "and", "river", "stone", "Lantern", "quiet", "über", "été", "market,", "seven", "orchard."]
    plain = [" ".join(draw.choice(words) + str(draw.randrange(40)) * draw.randrange(2) for _ in range(90)) for _ in range(30)]
    near = [plain[0].replace("river", "brook", 1), plain[1] + " end", plain[1]]
    odd = [None, "", " \n\t ", "one", "a b", "x" * 5000, "    mixed space", "Ünïcode " * 30]
    lines = ["\n".join([plain[2][:80], plain[2][:80], "", plain[3][:60]]), "word " * 3000]
    return [*plain, *near, *odd, *lines]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x", "y", 2, 3, 4) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0], rows[30]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_a_plain_count(docs):
    m = F.col("quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in judge_quality(docs).select("text", *(m[n] for n in names)).collect():
        assert tuple(row)[1:] == measures(row[0])


def test_quality_of_an_empty_table(nothing):
    assert judge_quality(nothing).count() == 0


def test_vote_model_finds_bad_documents_without_labels():
    draw = np.random.default_rng(3)
    good = draw.random(5000) < 0.85
    votes = np.zeros((5000, len(RULES)), int)
    for i in range(len(RULES)):
        votes[:, i] = -np.where(good, draw.random(5000) < 0.01, draw.random(5000) < 0.5).astype(int)
    model = fit_votes(votes, np.ones(5000))
    assert np.mean((model.log_odds(votes) > 0) == good) > 0.97


def test_vote_model_keeps_a_clean_corpus():
    votes = np.zeros((2, len(RULES)), int)
    votes[0, -1] = 1
    assert (fit_votes(votes, np.array([900, 100])).log_odds(votes) > 0).all()


# Plain paragraphs made up for the test, in languages whose common words no rule knows.
OTHER_LANGUAGES = {
    "Polish": "Rano wyszliśmy nad rzekę, bo chcieliśmy zobaczyć stary most przed remontem. Woda była spokojna, a na brzegu siedziało "
    "kilku wędkarzy. Jeden opowiedział nam, że jego dziadek pomagał budować ten most ponad sto lat temu. Potem zjedliśmy obiad w małej "
    "gospodzie, gdzie podano zupę grzybową i świeży chleb. Wróciliśmy do domu dopiero wieczorem, zmęczeni, ale bardzo zadowoleni z całego dnia.",
    "Finnish": "Aamulla lähdimme järvelle, koska halusimme nähdä vanhan sillan ennen korjausta. Vesi oli tyyni ja rannalla istui muutama "
    "kalastaja. Yksi heistä kertoi, että hänen isoisänsä auttoi rakentamaan siltaa yli sata vuotta sitten. Söimme lounaan pienessä "
    "majatalossa, jossa tarjottiin sienikeittoa ja tuoretta leipää. Palasimme kotiin vasta illalla väsyneinä, mutta hyvin tyytyväisinä koko päivään. "
    "Seuraavana kesänä aiomme tulla takaisin ystävien kanssa ja viipyä pidempään.",
    "Turkish": "Sabah erkenden nehre gittik, çünkü eski köprüyü onarımdan önce görmek istiyorduk. Su sakindi ve kıyıda birkaç balıkçı "
    "oturuyordu. Biri bize dedesinin yüz yıldan fazla zaman önce bu köprünün yapımında çalıştığını anlattı. Sonra küçük bir lokantada "
    "mantar çorbası içtik, taze ekmek yedik. Akşam eve yorgun ama çok mutlu döndük. Gelecek yaz arkadaşlarımızla tekrar gelip daha uzun kalmayı düşünüyoruz.",
    "Greek": "Το πρωί πήγαμε στο ποτάμι, γιατί θέλαμε να δούμε την παλιά γέφυρα πριν από την επισκευή. Το νερό ήταν ήρεμο και στην όχθη "
    "κάθονταν λίγοι ψαράδες. Ένας μας είπε ότι ο παππούς του βοήθησε στην κατασκευή της πριν από εκατό χρόνια. Μετά φάγαμε σε μια μικρή "
    "ταβέρνα σούπα με μανιτάρια και φρέσκο ψωμί. Γυρίσαμε στο σπίτι το βράδυ, κουρασμένοι αλλά πολύ χαρούμενοι.",
}


def test_clean_text_in_other_languages_is_kept(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    new = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(OTHER_LANGUAGES.values())], "doc_id long, text string")
    found = judge_quality(docs.unionByName(new)).filter("doc_id < 0").select("doc_id", "quality.verdict").collect()
    assert len(found) == len(OTHER_LANGUAGES) and all(r.verdict for r in found), found


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels_table = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_rules(spark, folder).join(labels_table, "doc_id").filter("n_words >= 20").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.97 * len(rows)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs):
    rows = near_duplicate_groups(docs).collect()
    texts = dict(enumerate(made_up_texts()))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    assert len(rows) == docs.count()
    for r in rows:
        assert r.fingerprint % (1 << 64) == prints[r.doc_id]
        assert r.component_id == group[r.doc_id]


def test_fingerprints_within_three_bits_are_linked(spark):
    from crashscope.llm.simhash import fingerprint_links

    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(60)]
    near = [x ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))) for x in base]
    prints = sorted({*base, *near, 0, (1 << 64) - 1, 7})
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    found = {(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert found == want


def test_one_document_of_each_group_stays(docs, nothing):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert drop_near_duplicates(nothing).count() == 0


def test_packed_pieces_rebuild_every_document(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs.dropDuplicates(["doc_id"]), path, 2, max_length=256).collect()
    found: dict[int, list] = {}
    for p in pieces:
        found.setdefault(p.doc_id, []).append((p.piece.start, bytes(p.piece.ids)))
        assert p.piece.length == len(p.piece.ids) // 4 and p.piece.length & (p.piece.length - 1) == 0 and p.piece.length <= 256
    for i, text in enumerate(made_up_texts()):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(found[i])) == want
    assert len({p.piece.sequence_id for p in pieces}) == len(pieces)
    assert pack_documents(nothing, path, 2).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, path, 2, max_length=100)


def test_shards_keep_groups_whole_and_sizes_near(spark, nothing):
    draw = random.Random(2)
    texts = [f"text {draw.randrange(4000)} " * draw.randrange(1, 9) for _ in range(6000)] + ["copy"] * 900 + [None] * 50
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    found = assign_shards(rows, 4, F.col("text"), size, F.col("id")).collect()
    assert sorted(r.id for r in found) == list(range(len(texts)))
    shards_of: dict = {}
    loads, slots = Counter(), {}
    for r in found:
        shards_of.setdefault(r.text, set()).add(r.shard)
        loads[r.shard] += len(r.text or "") + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in shards_of.values())
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(nothing, 4, F.col("text"), F.lit(1), F.col("doc_id")).count() == 0


def test_a_group_above_a_whole_shard_is_cut(spark):
    rows = spark.range(4000).withColumn("g", F.when(F.col("id") < 3000, 0).otherwise(F.col("id")))
    loads = Counter(r.shard for r in assign_shards(rows, 4, F.col("g"), F.lit(1), F.col("id")).collect())
    assert len(loads) == 4 and max(loads.values()) < 1300


def test_best_fit_takes_the_tightest_room():
    assert best_fit_decreasing([7, 6, 3, 4], 10, 2) == [0, 1, 0, 1]
    assert best_fit_decreasing([7, 6, 5], 10, 2) is None


def test_unigram_counts_match_a_plain_search():
    scores = {"▁": -5.0, "▁a": -2.0, "ab": -2.5, "b": -3.0, "a": -3.0, "▁ab": -6.0, "bb": -3.5, "abb": -4.0}
    counter = UnigramCounter(scores)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        options = [(best(text[1:])[0] - 20.0 * size, best(text[1:])[1] + size)]
        options += [(best(text[len(p) :])[0] + s, best(text[len(p) :])[1] + 1) for p, s in scores.items() if text.startswith(p)]
        return max(options, key=lambda o: o[0])

    for text in ("a", "ab", "abb", "abba", "babb", "bé", "ab abb a", "", " ", "aé" * 3):
        assert counter.count(text.encode()) == sum(best("▁" + w)[1] for w in text.split())


def test_license_phrases_and_notices(spark, nothing):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    )
    changed = notice.replace("hereby ", "").replace("free of charge", "at no charge")
    rows = [
        (1, "See the MIT License; mit license. GNU General\nPublic-License"),
        (2, f"some words before {changed} and after"),
        (3, "license mit, general public gnu license"),
        (4, None),
        (5, "permission of any person to copy this software"),
        (6, "cc by cc by " * 500),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "id int, text string"))
    out = {r.id: r for r in found.select("id", "licenses.*", labels(F.col("licenses.matches")).alias("labels")).collect()}
    assert [(m.label, m.first_word) for m in out[1].matches] == [("gpl", 6), ("mit", 2), ("mit", 4)]
    assert out[2].labels == "mit" and 0.8 <= out[2].matches[0].containment < 1
    assert [out[i].labels for i in (3, 4, 5)] == ["", "", ""]
    assert len(out[6].matches) == 1000
    assert scan_licenses(nothing).count() == 0


def test_checksums_of_packed_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.packed_sequences(spark, folder).limit(300).collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
