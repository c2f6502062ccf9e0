"""Handwritten evaluation sentences, independent of the default span model's training data generator.

PII is annotated as [kind|text]. All people, numbers and addresses are fictional.
"""

import re

_ANNOTATED_TEXT = """Contact [name|John Smith] for details.
Contact [name|Kevin Brown] for details.
The prize went to [name|Emma van der Berg] last spring.
Dear [name|Tobias Renner], your parcel has been dispatched.
According to [name|Nadia Haddad], the bridge will reopen in June.
"We are not amused," [name|Gareth Pritchard] said on Tuesday.
Kind regards, [name|Oluwaseun Adeyemi]
Name: [name|JOHN SMITH]
hi, my name is [name|john smith] and i need help with my order
Our solicitor, Mrs [name|Featherstone], will be in touch.
This chapter was written by [name|Ingrid Solheim] during a long winter.
I met [name|Rafael Montoya] at the station.
You could also ask Prof. [name|Kowalczyk] about the second experiment.
The photo shows [name|Sarah O. Whitfield] with her dog.
Many thanks to [name|Bao Tran] for the corrections.
Yesterday [name|Thomas Lindgren-Berg] resigned from the board.
The goal was scored by [name|Dmitri Volkov] in the last minute.
Nobody had seen [name|Priscilla Oyelaran] since Monday.
Sie wohnt in der [address|Hauptstraße 5] in Bonn.
Bitte liefern Sie an [address|Lindenweg 17a] und klingeln Sie zweimal.
Le bureau se trouve au [address|12 rue de Rivoli] depuis un an.
Vivimos en la [address|Calle Mayor 12] desde marzo.
Abita in [address|Via Garibaldi 3] con la madre.
Send the keys to [address|4820 Maple Hollow Drive] before Friday.
She moved to [address|9 Orchard Lane] after the flood.
You can reach the night nurse on [telephone|(312) 555-0188] until six.
Tel: [telephone|+49 30 5550 1234]
My mobile is [telephone|202-555-0147], but please text first.
He was born on [birthdate|17 October 1962] in a small village.
Date of birth: [birthdate|04/11/1990]
Her social security number is [ssn|219-09-9999].
Please pay into [account|DE44 5001 0517 5407 3249 31] within ten days.
Write to [mailbox|orders@example.co.uk] or to [mailbox|pat at example dot com] instead.
The request came from [host|192.0.2.44] at midnight.
The United Nations met in New York on 12 March 2019.
Contact customer support if the problem persists.
Dear reader, this is the last issue of the Evening Post.
The committee said that Chapter 7 would be revised in version 2.4.1.
A brown fox crossed the road and ran 300 metres down the lane.
Tickets cost $24.50 and the show starts at 19:30 in Hall 3.
Call the function twice to see the effect of caching.
Der Zug fährt um 8 Uhr von Gleis 12 ab.
La sesión de la tarde empieza en la Sala 4.
PLEASE READ THE SAFETY NOTES BEFORE USE."""

_SPAN = re.compile(r"\[(\w+)\|(.*?)\]")


def parse_annotated_sentences() -> list[tuple[str, list[tuple[str, int, int]]]]:
    def to_span(annotated_line: str, match: re.Match) -> tuple[str, int, int]:
        start = len(_SPAN.sub(r"\2", annotated_line[: match.start()]))
        return match[1], start, start + len(match[2])

    return [
        (_SPAN.sub(r"\2", line), [to_span(line, m) for m in _SPAN.finditer(line)])
        for line in _ANNOTATED_TEXT.splitlines()
    ]
