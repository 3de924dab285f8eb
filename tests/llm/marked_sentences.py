"""Natural-language sentences with PII spans manually annotated as ``{kind:value}``.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re

_ANNOTATION_PATTERN = re.compile(r"\{(\w+):([^}]*)\}")
_ANNOTATED_SENTENCES = """
Please ring the front desk on {phone:020 7946 0321} before noon.
You can reach me at {phone:(415) 555-0198} or on my cell, {phone:415-555-0172}.
Rufen Sie uns unter {phone:030 23125123} an.
Appelez le {phone:01 99 00 12 34} pour réserver.
Her extension changed, so dial {phone:312.555.0147} instead.
Questions go to {email:support(at)example.net} during the week.
I am {email:maria at example dot com} if anyone wants the slides.
Send the form to {email:k.olsen [at] example.org} by Friday.
The refund went to {bank_account:GB00 TEST 1234 5698 7654 32} last month.
Bitte überweisen Sie den Betrag auf {bank_account:DE00 1234 0000 0532 0130 00}.
Our new account is {bank_account:NL00TEST0417164300}, valid from March.
His number is {national_id:000-45-6789}, according to the form.
The card ending the dispute was {card:4000 1234 5678 9011}, expiry 04/27.
Charge it to {card:3700 123456 78901} please.
The request came from {ip:2001:db8:85a3::8a2e:370:7334} at night.
Its link-local address is {ip:fe80::1ff:4567}.
export API_KEY={secret:9f8e7d6c5b4a39281706f5e4d3c2b1a0}
Authorization: Bearer {secret:Zm9vYmFyMTIzNDU2Nzg5MGFiY2RlZg9x}
The log showed {secret:ghp_A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5p6Q7r8} in clear text.
db_password: {secret:tr0ub4dor3horse9}
The wifi password is {secret:Sunny2Meadow77}.
Yesterday Mrs. {person:Thornbury} signed the lease.
The talk by Prof. {person:Ingrid Solvang} starts at nine.
Dear {person:Tobias}, thank you for your letter.
Sehr geehrte Frau {person:Lindenau}, anbei die Rechnung.
Hello, my name is {person:Priya Raman} and I need help.
We thank Dr. {person:Jean-Luc Morvan} for the samples.
The parcel was signed for by {person:Oskar Brandvold} on 4 March.
They moved to {address:48 Alder Grove Road} in the spring.
Deliveries go to {address:1600 Larkspur Avenue}, second floor.
Elle habite au {address:17 rue Valmont} depuis 2019.
Sie wohnt in der {address:Birkenstraße 12} in Kassel.
La oficina está en {address:Calle Olmedo 23}, cerca del parque.
He was born on {birth_date:14 February 1971} in a small town.
Patient DOB: {birth_date:07/23/1988}, no known allergies.
Sie wurde am {birth_date:3.11.1965} geboren.
Date of birth: {birth_date:1990-12-01}
The museum opened on 12 April 1998 and had 340,000 visitors.
Order 5521839 shipped in 3 boxes of 12 kg each.
Upgrade from version 2.14.1 to 3.0 before March 31, 2025.
See ISBN 978-1-234-56789-7, pages 112-118.
The fix is in commit 4f2a9c81be07.
Flight BA 2490 leaves from gate 17 at 06:45.
The final score was 3-2, after 120 minutes.
Revenue rose 14.5% to $2,300,000 in 2023.
Room 214 is on the 2nd floor of Building 7.
The site lies at 48.8566, 2.3522 near the river.
Apollo 11 landed in July 1969.
Invoice 2024-00317 is due within 30 days.
Mix 250 g of flour with 2 eggs and 125 ml of milk.
"""


def parse_annotated_sentences() -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Return each sentence with annotations stripped, paired with its (kind, start, stop) spans."""

    def to_span(match: re.Match) -> tuple[str, int, int]:
        start = len(_ANNOTATION_PATTERN.sub(r"\2", match.string[: match.start()]))
        return match[1], start, start + len(match[2])

    lines = _ANNOTATED_SENTENCES.strip().splitlines()
    return [
        (
            _ANNOTATION_PATTERN.sub(r"\2", line),
            set(map(to_span, _ANNOTATION_PATTERN.finditer(line))),
        )
        for line in lines
    ]
