"""Sentences with marked personal data, from which the tagger learns.

All numbers, keys and people are made up. ``<kind:text>`` marks a span.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

EXAMPLES = """
token = "<secret:9f86d081884c7d659a2feaa0c55ad015a3bf4f1b>"
api_key = "<secret:5e884898da28047151d0e56f8dc62927>" and then
Set token = "<secret:2c26b46b68ffc68ff99b453c1d30413413422d70>" in the file
password: <secret:q7Zk29xLm4Tt81Vb>
secret = '<secret:AKx83jf02mQp47LsZ9wd51Hn>'
The key <secret:b1946ac92492d2347c6235b4d2611184a8c2e3d0> was sent
he said, token = "<secret:7d793037a0760186574b0282f2f435e7f3d1a2b9>" | next
bearer <secret:e3b0c44298fc1c149afbf4c8996fb92427ae41e4>
Pay to <iban:DE44 5001 0517 5407 3249 31> by Friday.
IBAN: <iban:FR14 2004 1010 0505 0001 3012 606>
Konto <iban:DE89370400440532013000> bei der Bank
Use <iban:ES91 2100 0418 4502 0005 1332>, please
Call me on <tel:(555) 123-4567> today.
Tel. <tel:030 / 555 01 23> oder später
Phone: <tel:555-013-4477>
Ring <tel:(020) 7946-0958> after six.
Fax <tel:(017) 555-2931> et merci
Her number is <ssn:078-05-1120>.
SSN <ssn:219-09-9999>, born in May
SSN: <ssn:457-55-5462>
The year 2019 was wet, and 2020 too.
It cost 1,250 euros and 99 cents.
Order 23904 has 12 items.
Invoice 500648960 of 2023-11-04 is open
At 10:30 the 45 guests left; 7 stayed.
The number 4845168114407329 is long.
The code 0810992847249404 and 9777946427004852 were printed
In Chapter 12, page 340, see Table 3.
Version 2.10.4 of the tool runs on port 8080.
He lives there, and she (his friend) does too.
The quick brown fox jumps over the lazy dog.
Lyon, Paris et Nice sont des villes.
Und dann ging er nach Hause. Das war gut.
La casa es grande, pero el coche no.
name = "value" and size = 25
<b>bold</b> text | cell | cell | 17
He wrote: "This is not a key", and left.
$$$ %%% ### &&& 123 ***
https://example.com/a/b1/index.html?id=25
Article 5(2) and 6(1) of the law, 2016/679
The result was 3-2, then 10-12 and 4-4.
A = B + C; x1 = y2 * 30
internationalisation and Donaudampfschifffahrtsgesellschaft
The ratio is 0.75 (see 4.2), up 12% since 1999.
MIT License, Copyright (c) 2015, all rights reserved
word1 word2 word3 word4
Die Nummer 17 und die 4711 sind weg.
The 1980s and the 21st century, 3rd edition
The server at 192.168.14.23 was down again today
From 10.0.0.138, then 172.16.254.1 and back
203.0.113.77 answered first, 198.51.100.4 never
ping 233.252.0.1 |
Write to anna.weber@example.org or info@mail.example.net please
mail: jo_42@example.com, thanks
Call +1 (212) 555-0187 today, or +44 20 7946 0991 later
+49 30 5550123 ist besetzt
The phone +1 (646) 555-0142 rang and rang
on +1 (917) 555-0169 there
Card 4111 1111 1111 1111 was declined, 5500005555555559 too
and again and again and again and again and again
nothing nothing nothing nothing nothing nothing nothing
somewhere somewhere somewhere somewhere somewhere somewhere
everybody understands everything about themselves nowadays
Considering everything, nobody understood whatever happened yesterday afternoon
Der Bundestag hat gestern beschlossen, dass alles anders werden soll
Les enfants jouent dans le jardin avec leurs amis depuis ce matin
El perro duerme en la cocina porque afuera hace mucho frío
One. Two, three. Four five. Six, seven eight.
To be or not to be, that is the question.
If we go up by it, so do I.
a b c d e f g h i j k
Ab Cd Ef Gh. Ij kl, Mn op. Qr.
| apple | banana | cherry | 12 | plum |
!!! *** ??? ### word### other&&& more%%%
77 red, 812 blue, 9041 green and 77120 black ones
12 34 56 78 90 12 34
1. First 2. Second 3. Third 4. Fourth
The The The The The The The the
Under Under Under Under Under Under
No No No No No No no
Heading Heading Heading Heading
Important Important Important Important
Anna Brown Met Peter Green In New York City Last Year
NEW YORK, SAN FRANCISCO AND LOS ANGELES ARE CITIES
IT IS A BIG OLD TREE
""".strip().splitlines()

_MARK = re.compile(r"<(secret|iban|tel|ssn):([^>]*)>")


def read_marks(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text without its marks, and the kind, start and end of each marked span."""
    text, spans, last = "", [], 0
    for mark in _MARK.finditer(line):
        text += line[last : mark.start()]
        spans.append((mark[1], len(text), len(text) + len(mark[2])))
        text, last = text + mark[2], mark.end()
    return text + line[last:], spans


def labelled_sentences(spark: SparkSession) -> DataFrame:
    """The sentences as a table of text and spans."""
    return spark.createDataFrame([read_marks(line) for line in EXAMPLES], "text string, spans array<struct<kind:string,start:int,end:int>>")
