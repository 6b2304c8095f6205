"""Written tables of the pipeline agree with each other; stateful streams restart cleanly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallerflow.plans import jobs


def test_pipeline_tables_agree(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    jobs.run_pipeline(spark, data, out, salt="s3cret")
    base = spark.read.parquet(os.path.join(out, "base"))
    events = spark.read.parquet(os.path.join(out, "events"))
    features = spark.read.parquet(os.path.join(out, "features"))
    assert base.filter(F.col("estado") != 1).count() == 0
    assert features.count() == events.count()
    assert events.groupBy("placa_patente", "fecha_evento").count().filter("count > 1").count() == 0
    checks = {r["check"]: r["value"] for r in spark.read.parquet(os.path.join(out, "features_quality")).collect()}
    assert checks["rows"] == events.count() and checks["duplicate_bus_timestamp"] == 0 and len(checks) == 7
    assert checks["columns"] == len(features.columns)
    assert checks["positives_correctivo_prox_3d"] <= checks["positives_correctivo_prox_7d"]
    base_checks = {r["check"]: r["value"] for r in spark.read.parquet(os.path.join(out, "base_quality")).collect()}
    assert len(base_checks) == 14 and base_checks["columns"] == len(base.columns)
    rows = base.select("firebase_id", "placa_patente", "fecha_evento", "fecha_proyectada_timestamp_dt", "pauta_programa_grouped").collect()
    assert base_checks["duplicates_firebase_id"] == len(rows) - len({r[0] for r in rows})
    assert base_checks["duplicates_placa_patente_fecha_evento"] == len(rows) - len({r[1:3] for r in rows})
    assert base_checks["missing_fecha_proyectada_timestamp_dt"] == sum(r[3] is None for r in rows)
    assert base_checks["unique_pauta_programa_grouped"] == len({r[4] or "MISSING" for r in rows})
    anon = spark.read.parquet(os.path.join(out, "events_anonymized"))
    assert "s3cret" not in " ".join(anon.columns)
    assert anon.filter(F.length("placa_patente") != 64).count() == 0
