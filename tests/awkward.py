"""Synthetic edge-case traffic. All names, numbers and malformed payloads are fictional.

Ids are drawn from small pools and timestamps fall on or next to the jobs' time boundaries, so that
ties, duplicates, late rows, deletes and foreign key changes occur frequently.
"""

from __future__ import annotations

import json
from random import Random

from tagloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import MIDNIGHT_MS, ShopFixture

USERS = ["1", "1", "1", "2", "3", "4", "5", "10", " 6", "m1"]
SKUS = ["1", "1", "2", "3", "4", "7", "no such sku", None]
TERMS = ["折叠手机", "眼影盘", " Lamp", "lamp ", "LAMP", "Ä", "a,b", " ", "", None]
AMOUNTS = [
    0,
    -5.5,
    999.99,
    "1000.00",
    1000,
    3999.99,
    "4000",
    12.3,
    "0.005",
    "",
    "lots",
    None,
]
NAMES = ["Ann", "Ann", "", None, 'line\nbreak, "quote" and \\', "霁汐"]
MALFORMED_JSON = [
    "",
    "null",
    "42",
    "[{}]",
    "{}",
    '{"id": "1"',
    '{"id": "1"} x',
    "{'id': '1'}",
    None,
]


class EdgeCaseGenerator:
    """Queues random log messages and CDC events in a shop fixture."""

    def __init__(self, shop: ShopFixture, seed: int):
        self.shop = shop
        self.random = Random(seed)
        self.sent_messages: list[str] = []
        self.sent_changes: list[dict] = []
        self.arrived_ms = MIDNIGHT_MS

    def queue(self, messages: int, changes: int) -> None:
        for _ in range(messages):
            self.arrived_ms += self._any(0, 1000, 9000, 10_000, 2 * MINUTE_MS)
            self.shop.message(self._message(), self.arrived_ms)
        for _ in range(changes):
            self.shop.envelope(**self._envelope())

    def _any(self, *values):
        return self.random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _time(self) -> int:
        day_offset_ms = self._any(0, 0, 0, 0, 1, 2, 5, 8, 10, 18) * DAY_MS
        minute_offset_ms = self._any(0, 0, 0, 2, 2, 5, 30, 60, 9 * 60) * MINUTE_MS
        return (
            MIDNIGHT_MS + day_offset_ms + minute_offset_ms + self._any(0, 0, 0, 1, -1)
        )

    def _id(self, max_id: int):
        id_value = self.random.randint(1, max_id)
        return (
            self._any(None, "")
            if self._chance(0.04)
            else self._any(id_value, str(id_value))
        )

    def _message(self) -> str | None:
        if self._chance(0.04):
            return self._any(*MALFORMED_JSON)
        if self.sent_messages and self._chance(0.1):
            return self._any(*self.sent_messages)
        self.sent_messages.append(
            json.dumps(self._event(), ensure_ascii=self._chance(0.5))
        )
        return self.sent_messages[-1]

    def _event(self) -> dict:
        common = {
            "mid": self._any("m1", "m1", "m1", "m2", "m3", "1", "", None),
            "uid": self._any(*USERS, 2, None, None, ""),
            "sid": self._any("s1", "s1", "s2", "s3", None),
            "is_new": self._any("1", "1", "0", None),
            "os": self._any(
                "Android 13", "Android 14", "Harmony", "iOS 17", " odd", "Web", None
            ),
            "ba": self._any("Acme", "Acme", "", None),
            "md": self._any("A1", "A1", "Ａ1", "😀"),
            "ch": self._any("web", "web", "Web ", None),
            "ar": "1",
            "vc": self._any("v1", "v1", None),
        }
        ts = self._any(self._time(), str(self._time()))
        event = {
            "common": common,
            "ts": self._any(-1, "soon") if self._chance(0.02) else ts,
        }
        item_type = self._any("keyword", "sku_id", "sku_id", "category3_id", None, None)
        sections = {
            "page": (0.9, self._page(item_type)),
            "start": (
                0.1,
                self._any({}, {"loading_time": 7}, {"loading_time": "10"}, "text"),
            ),
            "err": (0.15, self._any({}, {"error_code": 7}, {"error_code": "10"}, 5)),
            "displays": (
                0.3,
                self._any([], [], [], [None], ["text", 5]) + self._elements(),
            ),
            "actions": (
                0.3,
                self._elements(action_id=self._any("cart_add", "favor_add")),
            ),
        }
        event |= {
            name: payload
            for name, (probability, payload) in sections.items()
            if self._chance(probability)
        }
        return event

    def _page(self, item_type: str | None) -> dict:
        return {
            "page_id": self._any(
                "home", "good_detail", "cart", "order", "payment", None
            ),
            "item_type": item_type,
            "item": self._any(*(TERMS if item_type == "keyword" else SKUS)),
            "during_time": self._any(100, "250", -3, "long", None),
        }

    def _elements(self, **fields: str) -> list[dict]:
        return [
            {
                "item": self._any(*SKUS, "9"),
                "item_type": self._any("sku_id", "sku_id", "category3_id"),
                "ts": self._any(self._time(), None),
                **fields,
            }
            for _ in range(self._any(0, 1, 3))
        ]

    def _envelope(self) -> dict:
        if self.sent_changes and self._chance(0.08):
            return self._any(*self.sent_changes)
        rows, previous_rows = self._rows(), self._rows()
        table = self._any(*rows, *["order_info", "order_detail"] * 3, "user_info", None)
        op = self._any(*"cccuuuurrd", None if self._chance(0.3) else "u")
        row_json, previous_json = (
            json.dumps(by_table.get(table, {})) for by_table in (rows, previous_rows)
        )
        if self._chance(0.04):
            row_json = self._any(*MALFORMED_JSON)
        self.sent_changes.append(
            {
                "table": table,
                "db": "shop_test" if self._chance(0.02) else "shop",
                "op": op,
                "before": {
                    "d": row_json,
                    "u": self._any(previous_json, previous_json, None, "{"),
                }.get(op),
                "after": None if op == "d" else row_json,
                "ts_ms": self._any(None, -1) if self._chance(0.03) else self._time(),
            }
        )
        return self.sent_changes[-1]

    def _rows(self) -> dict[str, dict]:
        pick = self._any
        return {
            "user_info": {
                "id": pick(*USERS),
                "name": pick(*NAMES),
                "user_level": pick("1", "1", 2, None),
                "gender": pick("M", "F", "", None),
                "phone_num": pick("000-1", "000-1", "", None),
                "birthday": pick(
                    -25567, 11016, 11089, 11090, "9000", 13645, 20720, None
                ),
                "create_time": pick(self._time(), self._time(), None),
            },
            "user_info_sup_msg": {
                "uid": pick(*USERS),
                "height": pick("170", "1.75", 181, "0", "NaN", "tall", None),
                "unit_height": pick("cm", "cm", "m", "ft"),
                "weight": pick("60", "131", "-1", None),
                "unit_weight": pick("kg", "斤", None),
            },
            "order_info": {
                "id": self._id(20),
                "user_id": pick(*USERS, "", None),
                "total_amount": pick(*AMOUNTS),
                "original_total_amount": pick(*AMOUNTS),
                "create_time": pick(
                    self._time() + 8 * HOUR_MS, self._time() + 8 * HOUR_MS, "", None
                ),
                "order_status": pick("1001", "1002", 1003, "1005", "1006", None),
                "province_id": self._id(4),
                "operate_time": pick(
                    "2025-03-09 02:30:00",
                    "2024-02-29",
                    "2025-02-29",
                    "2025-3-9",
                    "",
                    None,
                ),
            },
            "order_detail": {
                "id": self._id(50),
                "order_id": self._id(22),
                "sku_id": pick(*SKUS),
                "sku_name": pick(*NAMES),
                "sku_num": pick(1, "3", None),
                "order_price": pick(*AMOUNTS),
                "split_total_amount": pick(*AMOUNTS),
                "split_coupon_amount": pick(*AMOUNTS),
            },
            "comment_info": {
                "id": self._id(9),
                "order_id": self._id(22),
                "appraise": pick("1201", 1202, "1201 ", "", None),
                "comment_txt": pick(*NAMES),
            },
            "sku_info": {
                "id": self._id(4),
                "spu_id": self._id(3),
                "tm_id": self._id(6),
                "category3_id": self._id(9),
                "sku_name": pick(*NAMES),
                "price": pick(*AMOUNTS),
            },
            "spu_info": {"id": self._id(3), "spu_name": pick(*NAMES)},
            "base_trademark": {"id": self._id(6), "tm_name": pick("Vexqora", *NAMES)},
            "base_category3": {"id": self._id(9), "category2_id": self._id(9)},
            "base_category2": {"id": self._id(9), "category1_id": self._id(9)},
            "base_category1": {"id": self._id(9), "name": pick(*NAMES)},
            "base_province": {"id": self._id(3), "name": pick(*NAMES)},
        }
