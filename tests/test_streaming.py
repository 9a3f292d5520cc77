"""Tests for late data, retractions and restarts. Transcripts and response bodies are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    timestamp_at,
    call,
    category,
    make_df,
    incoming,
    line,
    order,
    product,
    response,
    collect_rows,
    make_shop_tables,
    user,
)
from trastienda.sources.tables import Table
from trastienda.streaming.calls import CallEpisodes, ProfileEnrichment
from trastienda.streaming.orders import UnmatchedLines
from trastienda.streaming.replay import split_into_deliveries, replay
from trastienda.streaming.reports import CategorySales, MonthlyOrderStatus
from trastienda.streaming.responses import FetchHealth, LineIngestion


@pytest.fixture
def deliver(spark, monkeypatch):
    """Return a function that runs a streaming job with one batch of rows per input.

    With ``crash``, the job fails after writing its tables but before Spark commits the micro-batch. It is then
    restarted, so the same micro-batch is reprocessed.
    """

    def run_job(job, crash=False, **inputs):
        deliveries = [[make_df(spark, name, rows)] for name, rows in inputs.items()]
        if not crash:
            return replay(job, *deliveries)
        original_apply = job.apply

        def apply_then_fail(batch, label):
            original_apply(batch, label)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(job, "apply", apply_then_fail)
            replay(job, *deliveries)
        return run_job(job, **dict.fromkeys(inputs, []))

    return run_job


def test_split_into_deliveries_preserves_all_rows_in_order(spark):
    seqs = [-(2**63), -5, 0, 7, 2**63 - 1]
    deliveries = split_into_deliveries(make_df(spark, "seq bigint", zip(seqs)), "seq")
    assert [
        seq
        for delivery_df in deliveries
        for (seq,) in sorted(collect_rows(delivery_df))
    ] == seqs


def test_line_ingestion_deduplicates_responses_across_batches(spark, tmp_path, deliver):
    job = LineIngestion(spark, str(tmp_path))
    valid_response = response(1, "detalle_pedido", "5", '{"data": [{"detalle_id": 7}]}')
    deliver(
        job,
        respuestas_api=[
            valid_response,
            valid_response,
            response(2, "pedidos", "5", "<html>"),
        ],
    )
    second_batch = [
        valid_response,
        valid_response | {"respuesta_id": 3},
        response(4, "detalle_pedido", "5", "<html>"),
    ]
    lines_df = deliver(job, crash=True, respuestas_api=second_batch)
    assert_same_rows(lines_df.select("respuesta_id", "detalle_id"), [(1, 7), (3, 7)])
    assert collect_rows(job.failed.read().select("respuesta_id", "outcome")) == [
        (4, "bad_body")
    ]


def test_late_response_updates_its_hourly_window(spark, tmp_path, deliver):
    job = FetchHealth(spark, str(tmp_path))
    first_response = response(1, "pedidos", "1", "{}") | {"duracion_ms": 10}
    deliver(
        job,
        respuestas_api=[
            first_response,
            response(2, "pedidos", "2", None, status=None)
            | {"solicitado_en": timestamp_at(500)},
        ],
    )
    late_response = response(3, "pedidos", "3", None, status=500) | {
        "duracion_ms": 21,
        "solicitado_en": timestamp_at(0.99),
    }
    assert_same_rows(
        deliver(job, crash=True, respuestas_api=[first_response, late_response]),
        [
            (timestamp_at(0), "pedidos", 2, 0, 1, 1, 15.5, 21),
            (timestamp_at(500), "pedidos", 1, 1, 0, 0, None, None),
        ],
    )


def test_earlier_call_replaces_all_enrichment_from_later_call(spark, tmp_path, deliver):
    job = ProfileEnrichment(
        spark, str(tmp_path), make_shop_tables(spark, usuarios=[user(1, ciudad="CALI")])
    )
    later_call = call(1, 5, "Cliente: Tengo 130 años\nCliente: Vivo en la paz")
    assert collect_rows(
        deliver(job, llamadas=[later_call, call(2, 0, "Cliente: Mujer")])
    ) == [(1, 5, None, "CALI", 130, None)]
    deliver(job, crash=True, llamadas=[call(1, 2, "Cliente: Mujer")])
    assert collect_rows(deliver(job, llamadas=[later_call])) == [
        (1, 2, None, "CALI", None, "Femenino")
    ]


def test_late_call_merges_two_episodes(spark, tmp_path, deliver):
    job = CallEpisodes(spark, str(tmp_path))
    after_gap_ts = timestamp_at(72, microseconds=1)
    calls = [
        call(1, 0, when=timestamp_at(0)),
        call(1, 1, when=timestamp_at(48)),
        call(1, 2, when=after_gap_ts),
        call(1, 3),
    ]
    assert deliver(job, llamadas=calls).count() == 3
    episodes_df = deliver(
        job, crash=True, llamadas=[calls[0], call(1, 4, when=timestamp_at(24))]
    )
    assert_same_rows(
        episodes_df,
        [(1, timestamp_at(0), timestamp_at(48), 3), (1, after_gap_ts, after_gap_ts, 1)],
    )


def test_newer_version_moves_order_to_another_month(spark, tmp_path, deliver):
    job = MonthlyOrderStatus(spark, str(tmp_path))
    deliver(
        job,
        pedidos_lote=[
            incoming(5, order(1, 1, "2024-01-05")),
            incoming(6, order(2, 1, "2024-02-05")),
        ],
    )
    versions = [
        incoming(7, order(1, 1, "2024-02-06", "1.50", estado="Cancelado")),
        incoming(8, order(1, 1, total="n/d")),
        incoming(4, order(2, 1, "2024-03-05")),
    ]
    assert collect_rows(deliver(job, crash=True, pedidos_lote=versions)) == [
        (date(2024, 2, 1), 2, 1, 1, 11.5)
    ]


def test_counts_lines_arriving_before_or_after_their_order(
    spark, tmp_path, deliver, monkeypatch
):
    catalogue = make_shop_tables(
        spark, categorias=[category(1, "Libros")], productos=[product(1, 1)]
    )
    job = CategorySales(spark, str(tmp_path), catalogue)
    orders = [incoming(1, order(1, 1)), incoming(2, order(3, 1, estado="Pendiente"))]
    deliver(
        job,
        pedidos_lote=orders,
        detalle_lote=[incoming(key, line(key, key, 1)) for key in (1, 2, 3)],
    )

    # Simulate a failure after the new rows are stored but before the report is written.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Table, "replace")
        deliver(
            job,
            pedidos_lote=[incoming(3, order(2, 1)), incoming(4, order(3, 1))],
            detalle_lote=[incoming(4, line(4, 1, 1)), incoming(5, line(1, 1, 1, "99"))],
        )
    assert collect_rows(job.read()) == [(date(2024, 1, 1), "Libros", 1, 1, 10)]
    assert collect_rows(deliver(job, pedidos_lote=[], detalle_lote=[])) == [
        (date(2024, 1, 1), "Libros", 2, 3, 30)
    ]


def test_deduplicates_lines_across_orders(spark, tmp_path, deliver):
    catalogue = make_shop_tables(
        spark, categorias=[category(1, "Libros")], productos=[product(1, 1)]
    )
    job = CategorySales(spark, str(tmp_path), catalogue)
    deliver(
        job,
        pedidos_lote=[incoming(1, order(1, 1))],
        detalle_lote=[incoming(1, line(7, 1, 1))],
    )
    lines = [incoming(2, line(7, 900, 1, "99")), incoming(3, line(8, 900, 1, "5"))]
    report_df = deliver(
        job, pedidos_lote=[incoming(2, order(900, 1))], detalle_lote=lines
    )
    assert collect_rows(report_df) == [(date(2024, 1, 1), "Libros", 2, 2, 15)]


def test_late_order_fetch_retracts_unmatched_lines(spark, tmp_path, deliver):
    job = UnmatchedLines(spark, str(tmp_path))
    timestamps = [
        timestamp_at(4.5, -1),
        timestamp_at(4.5),
        timestamp_at(5.9),
        timestamp_at(6.5),
        timestamp_at(6.5, 1),
    ]
    lines = [incoming(seq, line(seq, 1, 1), ts) for seq, ts in enumerate(timestamps)]
    assert (
        deliver(
            job, pedidos_lote=[], detalle_lote=[*lines, incoming(9, line(9, None, 1))]
        ).count()
        == 6
    )
    fetches = [incoming(1, order(1, 1), timestamp_at(5.5)), incoming(2, order(None, 1))]
    assert_same_rows(
        deliver(job, crash=True, pedidos_lote=fetches, detalle_lote=[]).select("seq"),
        [(0,), (4,), (9,)],
    )
