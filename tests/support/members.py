"""Member test data. The default move is an eligible individual move of the main address that clears the company."""

from __future__ import annotations

from datetime import datetime

OLD_LABEL = "1 Elm\rAyr, MD 01234"
NEW_LABEL = "2 Fir\rBath, VA 02139-0042"
CHAPTERS = [{"product_major": "CHAPT", "product_minor": "VA"}]


def make_member(member_id: str, **overrides) -> dict:
    defaults = {
        "title": "Dr",
        "company": "Acme",
        "company_sort": "ACME",
        "company_record": 0,
        "chapter": "MD",
    }
    return {"id": member_id, "full_address": OLD_LABEL, **defaults, **overrides}


def attrs(member_id: str) -> dict:
    return {"id": member_id, "bookstore": 0}


def address(member_id: str, number: int = 1, **overrides) -> dict:
    defaults = {
        "purpose": "MAIN",
        "address_1": "1 Elm",
        "country": "US",
        "full_address": OLD_LABEL,
        "mail_code": "C1",
    }
    return {"id": member_id, "address_num": number, **defaults, **overrides}


def move(member_id: str, number: int = 1, **overrides) -> dict:
    new_address = {
        "new_add1": "2 Fir",
        "new_city": "Bath",
        "new_state": "VA",
        "new_zip": "02139",
        "new_zip4": "0042",
    }
    defaults = {"ncoa_mtype": "I", "status": 0, "received_at": datetime(2024, 1, 20)}
    return {
        "clientid": member_id,
        "addressid": number,
        **new_address,
        **defaults,
        **overrides,
    }
