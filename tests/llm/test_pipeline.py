"""The corpus pipeline on a small table: which documents it keeps, and with which texts."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"xa": ["ka", "to", "mi", "ru", "fe", "lo"], "xb": ["sche", "ung", "gel", "ost", "bra", "wim"]}


def test_each_stage_takes_what_it_should(spark, tmp_path):
    r = random.Random(12)
    text = lambda lang, n: " ".join("".join(r.choices(SYLLABLES[lang], k=3)) for _ in range(n))
    clean = {i: (text(lang, 80), lang) for i, lang in enumerate(["xa", "xb"] * 40)}
    near = clean[0][0].split()
    near[-1] = "ende"
    passage, item = text("xa", 60), text("xb", 12)
    front, back = text("xa", 50), text("xa", 50)
    rows = {**clean, 100: (" ".join(near), "xa"), 101: (clean[1][0], None), 102: ("!!! 777 ???", "xa"), 103: (None, None), 104: ("", "xb"),
            105: (f"{front} {passage} {text('xa', 50)}", "xa"), 106: (f"{text('xa', 50)} {passage} {back}", "xa"),
            107: (f"{text('xb', 50)} {item} {text('xb', 50)}", "xb")}
    spark.createDataFrame([(i, t, lang, "s", len(t or ""), "extra") for i, (t, lang) in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, _node string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(clean) | {105, 106}
    assert all(found[i].text == t and found[i].lang == lang for i, (t, lang) in clean.items())
    assert passage[:100] not in found[105].text and found[105].text.startswith(front) and found[106].text.endswith(back)
    assert all(x.decodes and x.n_tokens == len(x.token_ids) > 0 and x.n_chars == len(x.text) and x._node == "extra" for x in found.values())
