"""Language ID and licence scan: gradients, held-out accuracy and built cases."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import languages, licences


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = languages.Network.new(["x", "y", "z"], rng)
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    data, label = rng.integers(0, 256, (7, 5)), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(net.label(data)[:, label, np.arange(5)]).mean()
    grads = net.gradients(data, label)
    for name, w in net.weights.items():
        k = np.unravel_index(np.abs(grads[name]).argmax(), w.shape)
        w[k] += 1e-2
        up = loss()
        w[k] -= 2e-2
        down = loss()
        w[k] += 1e-2
        assert abs((up - down) / 2e-2 - grads[name][k]) < 0.02 * abs(grads[name][k]) + 1e-5, name


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = languages.train(docs.where(~held_out))
    # A letterless, an empty and a null text, and columns named like the results.
    odd = spark.createDataFrame([(-1, "12 34 !?", "q"), (-2, "", "q"), (-3, None, "q"), (None, "Is the erresh, of of lyestion, was and", "q")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in languages.identify(odd, network).collect()}
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (-1, -2, -3)) and found[None].lang_pred == "en"
    right = languages.identify(docs.where(held_out), network).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    long = "De la ción que " * 40_000
    assert abs(network.documents([long])[0].sum() - 1) < 1e-4
    assert languages.train(odd.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in languages.identify(odd, None).collect()} == {"und"}


def test_every_label_is_learned(spark):
    rows = [(k, f"{'abcdefghijkl'[k % 12] * 9} {k} " * 9, f"l{k % 12:02}") for k in range(600)] + [(999, "zz yy xx " * 30, "rare")]
    network = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert network.languages == sorted({lang for _, _, lang in rows})


def test_licence_notices(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    classifier = licences.train(docs)
    assert max(zip(classifier.intercepts, classifier.classes))[1] == licences.ORDINARY
    # Made-up documents around well-known notices.
    rows = [
        (1, "The first line.\nReleased under the MIT License.\nMore.", "a"),
        (2, "LICENSED under the Apache License,\tVersion 2.0!", "b"),
        (3, "Use it under the licence of your choice, said nobody.", None),
        (4, "This library is licensed under the GNU Lesser General Public License, version 2.1.\n\nThis work is licensed under the GNU General Public License, version 3.", "c"),
        (5, None, None), (6, "", None), (None, "Released under the MIT License.", "d"), (1, "The first line.\nReleased under the MIT License.\nMore.", "a"),
        (7, "Released under a custom license.", "e"),
    ]
    built = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = sorted((r.doc_id, r.start, r.family) for r in licences.licence_notices(built, classifier).collect() if r.doc_id != 3)
    assert got == [(1, 16, "mit"), (2, 0, "apache-2.0"), (4, 0, "lgpl"), (4, 84, "gpl"), (7, 0, "unknown")]
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike("(?i)licen[cs]e"))
    found = licences.licence_notices(docs, classifier)
    assert found.select("doc_id").distinct().exceptAll(lines.select("doc_id").distinct()).count() == 0
    assert found.where("family != 'unknown'").count() >= 0.95 * lines.count()
    assert licences.licence_notices(built.limit(0), classifier).count() == 0
    # Notices of families without an entry.
    others = [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    ]
    unnamed = licences.licence_notices(spark.createDataFrame(list(enumerate(others)), "doc_id long, text string"), classifier)
    assert sorted((r.doc_id, r.family) for r in unnamed.collect()) == [(k, "unknown") for k in range(len(others))]
    # The headers as they stand in source files, wrapped, and one of them in three equal rows.
    headers = {
        "gpl": "    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, subject to the following conditions:",
        "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at",
    }
    texts = [(family, f"A short line.\n{header}") for family, header in headers.items()]
    wrapped = licences.licence_notices(spark.createDataFrame(texts + texts[:1] * 2, "doc_id string, text string"), classifier).collect()
    assert sorted((r.doc_id, r.family, r.start) for r in wrapped) == [(f, f, 14) for f in sorted(headers)]
    room = [("once", "Use of this room is subject to approval."), *[("often", "Use of this room is subject to approval.")] * 3]
    assert licences.licence_notices(spark.createDataFrame(room, "doc_id string, text string"), classifier).count() == 0
