"""Signature rules for licence notices.

Rules read a text as lower-case words with single blanks between them, so
``Apache-2.0`` is ``apache 2 0``. Each licence below has a name pattern; the
three forms of ``FORMS`` turn it into rules for an identifier tag, a grant and a
bare mention. ``SENTENCES`` are wordings of the licence texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Rule(NamedTuple):
    """Every match of ``pattern`` holds one of the ``keywords``, which ``|`` separates; a higher ``priority`` is better evidence.

    If there are ``signs``, every match holds one of them as well. They tell
    texts without notices apart where keywords are parts of common words.
    """

    label: str
    priority: int
    keywords: str
    pattern: str
    signs: str = ""


#: Label, keywords, pattern of the name.
LICENSES = [
    ("0bsd", "bsd", r"(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("afl-3.0", "afl|academic free", r"(?:afl 3 0|academic free license(?: version)? 3 0)"),
    ("agpl-3.0", "agpl|affero", r"(?:agpl(?: ?v?3(?: 0)?)?|(?:gnu )?affero general public license(?: version 3| v3)?)"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic(?: license)?(?: version)? 1 0"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?(?: version)? 2 0"),
    ("beerware", "beerware|beer ware", r"beer ?ware"),
    ("blueoak-1.0.0", "blue", r"blue ?oak(?: model)?(?: license)?(?: 1 0 0)?"),
    ("boost-1.0", "bsl 1|boost software", r"(?:bsl 1 0|boost software license(?: version)?(?: 1 0)?)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("busl-1.1", "busl|business source", r"(?:busl 1 1|business source license(?: version)?(?: 1 1)?)"),
    ("cc-by-3.0", "cc by|creative commons", r"(?:cc by|creative commons attribution) 3 0"),
    ("cc-by-4.0", "cc by|creative commons", r"(?:cc by|creative commons attribution) 4 0"),
    ("cc-by-nc", "cc by|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by|creative commons", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by|creative commons", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0|creative commons", r"(?:cc0(?: 1 0)?|creative commons zero)"),
    ("cddl-1.0", "cddl|common development", r"(?:cddl(?: 1 [01])?|common development and distribution license)"),
    ("cecill-2.1", "cecill", r"cecill(?: [bc])?(?: 2 1)?"),
    ("cpal-1.0", "cpal|common public", r"(?:cpal 1 0|common public attribution license)"),
    ("cpl-1.0", "cpl|common public", r"(?:cpl 1 0|common public license)"),
    ("ecl-2.0", "ecl|educational community", r"(?:ecl 2 0|educational community license)"),
    ("epl-1.0", "epl|eclipse", r"(?:epl 1 0|eclipse public license(?: version| v)? 1 0)"),
    ("epl-2.0", "epl|eclipse", r"(?:epl 2 0|eclipse public license(?: version| v)? 2 0)"),
    ("eupl-1.2", "eupl|european union", r"(?:eupl(?: 1 2)?|european union public licen[cs]e)"),
    ("fsl", "functional source", r"functional source license"),
    ("gfdl-1.3", "gfdl|free documentation", r"(?:gfdl(?: 1 [123])?|gnu free documentation license)"),
    ("gpl-1.0", "gpl|general public", r"(?:gpl ?v?1(?: 0)?|(?:gnu )?general public license(?: version| v)? ?1)"),
    ("gpl-2.0", "gpl|general public", r"(?:gpl ?v?2(?: 0)?|(?:gnu )?general public license(?: version| v)? ?2)"),
    ("gpl-3.0", "gpl|general public", r"(?:gpl ?v?3(?: 0)?|(?:gnu )?general public license(?: version| v)? ?3)"),
    ("isc", "isc|internet systems", r"(?:isc|internet systems consortium)"),
    ("json", "json", r"json"),
    ("lgpl-2.1", "lgpl|lesser general", r"(?:lgpl ?v?2 1|(?:gnu )?lesser general public license(?: version| v)? 2 1)"),
    ("lgpl-3.0", "lgpl|lesser general", r"(?:lgpl ?v?3(?: 0)?|(?:gnu )?lesser general public license(?: version| v)? 3)"),
    ("libpng", "libpng", r"libpng(?: 2 0)?"),
    ("llama", "llama", r"llama [2-9](?: [0-9])?(?: community)?"),
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"(?:mit 0|mit no attribution)"),
    ("mpl-1.1", "mpl|mozilla", r"(?:mpl 1 1|mozilla public license(?: version| v)? 1 1)"),
    ("mpl-2.0", "mpl|mozilla", r"(?:mpl 2 0|mozilla public license(?: version| v)? 2 0)"),
    ("ms-pl", "ms pl|microsoft", r"(?:ms pl|microsoft public)"),
    ("ms-rl", "ms rl|microsoft", r"(?:ms rl|microsoft reciprocal)"),
    ("mulanpsl-2.0", "mulan", r"mulan ?psl(?: 2 0| v2)?"),
    ("ncsa", "ncsa", r"(?:ncsa|university of illinois ncsa open source)"),
    ("odbl-1.0", "odbl|open database", r"(?:odbl(?: 1 0)?|open database license)"),
    ("odc-by-1.0", "odc by|open data commons", r"(?:odc by(?: 1 0)?|open data commons attribution)"),
    ("ofl-1.1", "ofl|open font", r"(?:ofl(?: 1 1)?|sil open font license)"),
    ("openrail", "rail", r"(?:creativeml )?open ?rail(?: m)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3.0", "osl 3|open software", r"(?:osl 3 0|open software license)"),
    ("pddl-1.0", "pddl|public domain dedication", r"(?:pddl(?: 1 0)?|public domain dedication and license)"),
    ("php-3.01", "php", r"php(?: license)?(?: version)? 3 01?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "psf|python software", r"(?:psf(?: 2 0)?|python software foundation)"),
    ("qpl-1.0", "qpl|q public", r"(?:qpl(?: 1 0)?|q public)"),
    ("ruby", "ruby", r"ruby"),
    ("sspl-1.0", "sspl|server side public", r"(?:sspl(?: 1 0)?|server side public license)"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "upl 1|universal permissive", r"(?:upl 1 0|universal permissive license)"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software(?: notice)?)?"),
    ("wtfpl", "wtfpl|do what the", r"(?:wtfpl|do what the f\S+ you want to public license)"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib"),
    ("zpl-2.1", "zpl|zope", r"(?:zpl 2 1|zope public license)"),
]

#: Priority, signs and pattern; ``NAME`` stands for the licence's name.
FORMS = [
    (3, "spdx license", r"spdx license identifier NAME(?: only| or later)?"),
    (2, "licen|released|distributed|published|provided|available|covered",
     # What is published "by" someone names its author; only a licence covers something "by" its terms.
     r"(?:(?:licen[cs]ed|covered)(?: \S+){0,3}? (?:under|by)|(?:released|distributed|published|provided|available)(?: \S+){0,3}? under)"
     r"(?: the)?(?: terms of)?(?: the)?(?: gnu)? NAME(?: licen[cs]e)?"),
    (1, "licen", r"(?:NAME licen[cs]e|licen[cs]e NAME)"),
]

#: Label, keywords, wording.
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "substantial portions", r"shall be included in all copies or substantial portions of the software"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "except in compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache org licenses", r"(?:http|https) www apache org licenses license 2 0"),
    ("apache-2.0", "apache license", r"apache license(?: version| v)? ?2(?: 0)?"),
    ("gpl", "terms of the gnu", r"redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "everyone is permitted", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("lgpl", "lesser general", r"under the terms of the gnu lesser general public license"),
    ("agpl", "affero general", r"under the terms of the gnu affero general public license"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("epl", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "provided as is", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("boost-1.0", "boost software", r"distributed under the boost software license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed|donated)(?: \S+){0,3}? (?:into|in|to) the public domain"),
    ("wtfpl", "just do what", r"you just do what the f\S+ you want to"),
    ("cc-by", "creativecommons org", r"(?:http|https) creativecommons org licenses by(?: [a-z]{2})* [1-4] [05]"),
    ("cc0-1.0", "creativecommons org", r"(?:http|https) creativecommons org publicdomain zero 1 0"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("copyright", "copyright", r"copyright(?: c)? (?:19|20)[0-9]{2}"),
]

def gate(rules: Iterable[Rule], phrases: Iterable[str] = ()) -> list[str]:
    """Words of which every match of the rules and every phrase holds one."""
    words = {*phrases, *(word for rule in rules for word in (rule.signs or rule.keywords).split("|"))}
    return sorted(word for word in words if not any(other != word and other in word for other in words))


def default_rules() -> list[Rule]:
    """The rules for all licences and wordings, best evidence first."""
    named = [Rule(label, priority, keywords, pattern.replace("NAME", name), signs)
             for priority, signs, pattern in FORMS for label, keywords, name in LICENSES]
    return sorted(named + [Rule(label, 3, keywords, text) for label, keywords, text in SENTENCES], key=lambda r: -r.priority)
