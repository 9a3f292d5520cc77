"""Fake shop API, implemented as a transport callable."""

import json
import uuid
from dataclasses import dataclass
from pathlib import Path

from tests.support import line, order, product, user

BASE_URL = "https://shop.invalid/api"
RECORDS = {
    "usuarios/random?cantidad=500": [
        user(2, telefono="555 0142", ciudad="cali", edad=30, genero="f"),
        user(1),
    ],
    "llamadas/usuario/1": [
        {"transcripcion": "Cliente: Vivo en la paz"},
        {"transcripcion": "Cliente: Mujer"},
    ],
    "pedidos/usuario/2": [order(21, 2), order(20, 2)],
    "pedidos/usuario/1": [order(order_id, 1) for order_id in range(10, 15)],
    "detalle_pedido/pedido/21": [line(3, 21, 1), line(1, 21, 1)],
    "detalle_pedido/pedido/20": [line(2, 20, 1), line(5, 20, 1)],
    "detalle_pedido/pedido/10": [line(4, 10, 1)],
    **{
        f"productos?limit=120&offset={120 * page}": [product(page, 1)]
        for page in range(3)
    },
}


@dataclass(frozen=True)
class FakeApi:
    """Serve responses from ``RECORDS``. Each request is logged to a file because calls run in other processes."""

    folder: Path
    silent_on: str = ""
    refuses: str = ""

    def __call__(self, url, timeout):
        route = url.removeprefix(f"{BASE_URL}/")
        (self.folder / f"{uuid.uuid4()}.request").write_text(
            json.dumps([route, timeout])
        )
        if route == self.silent_on:
            raise TimeoutError
        if route == self.refuses:
            return 404, ""
        return 200, json.dumps({"data": RECORDS.get(route, [])}, default=str)

    def requests(self):
        return sorted(
            tuple(json.loads(path.read_text()))
            for path in self.folder.glob("*.request")
        )
