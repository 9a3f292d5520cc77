"""All people, calls and responses in this module are synthetic test data."""

from datetime import date

from tests.support import (
    assert_same_rows,
    call,
    make_df,
    incoming,
    order,
    response,
    collect_rows,
    user,
    write_dataset,
)
from trastienda.plans.accounts.erasure import purge_response_log
from trastienda.plans.accounts.queries import (
    erase_inactive_customers,
    merge_duplicate_customers,
)
from trastienda.sources.tables import Table


def test_merges_same_name_customers_linked_via_batch_but_not_relatives(spark, tmp_path):
    users = [
        user(1, nombre=" ANA", telefono="555 0142", ciudad="Lima", edad=31),
        user(2, nombre="ana", fecha_registro=date(2022, 1, 1), edad=30),
        user(3, telefono="5550142", ciudad="Cali", genero="f"),
        user(4, nombre="Luis", telefono="5550142"),
        *(user(user_id, nombre=" ", telefono="5550142") for user_id in (5, 6)),
    ]
    linking_row = incoming(0, user(99, email=user(2)["email"], telefono="555-0142"))
    orders = [
        order(order_id, user_id) for order_id, user_id in enumerate([1, 3, 3, 4, 77])
    ]
    data_dir = write_dataset(
        tmp_path, {"usuarios": users, "usuarios_lote": [linking_row], "pedidos": orders}
    )

    merged_df = merge_duplicate_customers(spark, data_dir, f"{data_dir}/out")
    assert_same_rows(
        merged_df.drop("apellido", "email", "fecha_registro", "pais"),
        [
            (2, "ana", "555 0142", "Lima", 30, "f", 3, 3, 30),
            (4, "Luis", "5550142", None, None, None, 1, 1, 10),
            *(
                (user_id, " ", "5550142", None, None, None, 1, 0, 0)
                for user_id in (5, 6)
            ),
        ],
    )
    assert_same_rows(
        Table(spark, f"{data_dir}/out/survivors").read(),
        zip(range(1, 7), [2, 2, 2, 4, 5, 6]),
    )
    reassigned_orders_df = Table(spark, f"{data_dir}/out/pedidos").read()
    assert_same_rows(
        reassigned_orders_df.select("pedido_id", "usuario_id"),
        enumerate([2, 2, 2, 4, 77]),
    )


def test_erasure_covers_all_tables_and_preserves_other_data_verbatim(spark, tmp_path):
    retained_json = '{"usuario_id":2,"edad":3.40e1,"nota":"]}, \\"data\\": \\u00f1"}'
    page = f'{{"meta": {{"data": [1]}}, "data" : [{{"usuario_id": "1.0"}},{retained_json}, 7, {{"usuario_id":1}}], "total": 4}}'
    responses = [
        *[response(1, "usuarios", None, page)] * 2,
        response(2, "usuarios", None, '{"data": [{"usuario_id": 1, "nom'),
        response(3, "usuarios", None, page, status=500),
        *(
            response(response_id, "llamadas", key, "{}")
            for response_id, key in [(4, "1"), (5, "2"), (6, None)]
        ),
        response(7, "pedidos", "1", "{}"),
    ]
    tables = {
        "usuarios": [
            user(1, estado_cuenta="Inactivo", edad=30),
            user(2, estado_cuenta="inactivo", edad=9),
        ],
        "usuarios_lote": [
            incoming(seq, user(user_id)) for seq, user_id in enumerate([1, 2, 2, None])
        ],
        "llamadas": [call(1, 0), call(2, 0), call(2, 0)],
        "respuestas_api": responses,
    }
    data_dir = write_dataset(tmp_path, tables)
    assert_same_rows(
        erase_inactive_customers(spark, data_dir, f"{data_dir}/out").drop(
            "apellido", "telefono", "ciudad", "genero"
        ),
        [
            (1, "Borrado", "1@borrado.invalid", None, True, 0, 0, 0),
            (2, "Ana", "u2@example.test", 9, False, 1, 2, 1),
        ],
    )
    assert Table(spark, f"{data_dir}/out/usuarios_lote").read().count() == 3

    purged_df = Table(spark, f"{data_dir}/out/respuestas_api").read()
    purged_page = (
        f'{{"meta": {{"data": [1]}}, "data" : [{retained_json}, 7], "total": 4}}'
    )
    expected_bodies = [
        *[(1, purged_page)] * 2,
        (2, None),
        (3, None),
        (5, "{}"),
        (6, "{}"),
        (7, "{}"),
    ]
    assert_same_rows(purged_df.select("respuesta_id", "cuerpo"), expected_bodies)
    assert_same_rows(
        purge_response_log(purged_df, make_df(spark, "usuario_id bigint", [(1,)])),
        collect_rows(purged_df),
    )
