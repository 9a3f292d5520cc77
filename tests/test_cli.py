import pytest

from tests.support import timestamp_at, call, make_df
from trastienda.catalog import all_queries
from trastienda.cli import main

# Synthetic CSVs mimicking a third-party export: no arrival-order column, integers as floats, and omitted columns.
FILES = {
    "categorias": "categoria_id,nombre,activa\n1,Libros,1\n",
    "productos": "producto_id,nombre,categoria_id,proveedor_id,precio,costo\n10,Novela,1.0,3,9.5,4\n",
    "usuarios": "usuario_id,nombre,apellido,email,fecha_registro\n1,Ana,Ruiz,ana@example.test,2023-01-01\n",
    "pedidos": "pedido_id,usuario_id,fecha_pedido,estado,subtotal,total\n5,1,2024-01-05,Entregado,19,19\n",
    "detalle_pedido": (
        "detalle_id,pedido_id,producto_id,cantidad,precio_unitario,subtotal\n1,5,10,2,9.5,19\n2,5,10,0,1,0\n"
    ),
}


def test_report_command_fails_on_missing_warehouse(spark, tmp_path, capsys):
    assert (
        main(["report", "vista_pedidos_mensuales", "--warehouse", str(tmp_path)]) == 2
    )
    assert "Path does not exist" in capsys.readouterr().err


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_command_prints_rows(spark, odd_dir, capsys):
    assert main(["query", "user_null_profile", "--data", odd_dir]) == 0
    assert "estado_cuenta" in capsys.readouterr().out


def test_stream_command_processes_inbox(spark, tmp_path, capsys):
    make_df(spark, "llamadas", [call(4711, 0, when=timestamp_at())]).write.parquet(
        str(tmp_path / "inbox")
    )
    path_args = ["--inbox", str(tmp_path / "inbox"), "--state", str(tmp_path / "state")]
    assert main(["stream", "call-episodes", *path_args]) == 0
    assert "4711" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--warehouse"):
        main(["stream", "enrich-users", *path_args])
