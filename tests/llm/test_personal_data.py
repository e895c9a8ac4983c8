"""Personal data in texts.  All people, places and numbers here are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from moodmill.llm.personal_data import  pattern_spans
from moodmill.llm.word_tagger import best_labels

#: The tagger's settings were chosen by how well it does on these.
TUNED_ON = """
My name is {person Nora Whitlock} and I come from the coast.
His name is {person Pavel Dvorak}.
Name: {person Greta Lindqvist}
Please ask {person Mr. Samuel Thorne} about the bill.
Ich heiße {person Dieter Falk}.
Mein Name ist {person Rosa Engel}.
Je m'appelle {person Luc Perrin}.
Me llamo {person Pablo Reyes}.
I live at {street 88 Willow Lane}.
We moved to {street 305 Forest Road} in June.
Ich wohne in der {street Schillerstraße 27}.
J'habite au {street 52 rue Lafayette}.
Call me at {phone_local (628) 555-0167} tomorrow.
My phone number is {phone_local 303-555-0112}.
Phone: {phone_local 555-0155}
Telefon: {phone_local 0221 5550 4321}
She was born on {birth_date 29 August 1979}.
Date of birth: {birth_date 1969-12-03}
geboren am {birth_date 01.02.1983}
SSN: {id_number 362-44-1187}
My SSN is {id_number 501-22-7654}.
Passport number: {id_number M4471902}
IBAN: {id_number FR7630006000011234567890189}
The festival starts on 12 June 2024 in the old town.
Take the Northern Road to the bridge, then turn left.
The name of the game is patience.
It was born of need and it shows.
""".strip().splitlines()

#: These had no part in that.
HELD_OUT = """
My name is {person Oliver Hastings} and I sell boats.
Her name is {person Ines Carvalho}.
Name: {person Viktor Lindholm}
Please ask {person Mrs. Agnes Porter} for the form.
Contact {person Mr. Leon Baxter} before noon.
Ich heiße {person Frieda Stein} und suche eine Wohnung.
Mein Name ist {person Holger Winter}.
Je m'appelle {person Colette Garnier}.
Me llamo {person Andrea Molina}.
I live at {street 19 Chapel Road} with my brother.
We moved to {street 740 Cedar Avenue} in autumn.
Address: {street 62 Garden Lane}
Wir wohnen in der {street Marktstraße 9}.
J'habite au {street 71 rue Racine}.
Call me at {phone_local (707) 555-0181} on Sunday.
My phone is {phone_local (312) 555-0126}.
Telefon: {phone_local 0341 5550 987}
He was born on {birth_date 17 October 1952}.
DOB: {birth_date 06/14/1987}
née le {birth_date 05/03/1995}
SSN: {id_number 611-08-2943}
passport number {id_number P2290176}
IBAN: {id_number NL91ABNA0417164300}
The court met on 17 October 2023 in the main hall.
Chapel Road was closed, so we took the bus.
Her answer is simple: wait for the summer.
The address on the box was Garden Lane Farm Shop.
""".strip().splitlines()


def plain_spans(text):
    """The same rules, one plain pattern each."""
    def luhn(digits):
        values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in values) % 10 == 0

    def number(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)]
    return sorted(((m.start(), m.end(), kind) for kind, pattern, test in rules for m in re.finditer(pattern, text) if test(m[0])),
                  key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[2])))


def test_patterns_match_plain_ones():
    rng = random.Random(3)
    parts = ["a", "b_c", "@", "@", ".", ".", "-", "+", "%", " ", "1", "25", "300", "4735962573099581", "x@y.z", "1.2.3.4",
             "+1 (017) 555-7713", "é", "(", ")", "0", "\n", "007"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_labels_are_the_most_probable_ones():
    rng = np.random.default_rng(2)
    votes, moves, lengths = rng.normal(size=(20, 5, 3)), rng.normal(size=(3, 3)), np.arange(20) % 5 + 1
    got = best_labels(votes, lengths, moves)
    for row, length in enumerate(lengths):
        def score(path):
            return sum(votes[row, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=int(length)), key=score)
        assert tuple(got[row]) == best + (0,) * (5 - int(length))
