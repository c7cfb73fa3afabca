"""Signatures of licence notices, the most telling ones first.

They are matched against a text's words in lower case, joined by single spaces, so
``Apache-2.0`` reads ``apache 2 0``.  A line holds the label, a word that every match
contains, and the pattern.  Of two detections of which one lies inside the other, the
one from the earlier line counts.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature; ``confidence`` tells how surely it names the licence of the text."""

    label: str
    keyword: str
    pattern: str
    confidence: float


# Machine-readable tags.
TAGS = """
apache-2.0 | apache | spdx license identifier apache 2 0
apache-1.1 | apache | spdx license identifier apache 1 1
mit-0 | mit | spdx license identifier mit 0
mit | mit | spdx license identifier mit
agpl-3.0 | agpl | spdx license identifier agpl 3 0(?: only| or later)?
lgpl-3.0 | lgpl | spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-2.1 | lgpl | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.0 | lgpl | spdx license identifier lgpl 2 0(?: only| or later)?
gpl-3.0 | gpl | spdx license identifier gpl 3 0(?: only| or later)?
gpl-2.0 | gpl | spdx license identifier gpl 2 0(?: only| or later)?(?: with classpath exception 2 0| with linux syscall note)?
gpl-1.0 | gpl | spdx license identifier gpl 1 0(?: only| or later)?
gfdl | gfdl | spdx license identifier gfdl 1 [123](?: only| or later)?
bsd-4-clause | bsd | spdx license identifier bsd 4 clause
bsd-3-clause | bsd | spdx license identifier bsd 3 clause(?: clear)?
bsd-2-clause | bsd | spdx license identifier bsd 2 clause(?: patent)?
0bsd | 0bsd | spdx license identifier 0bsd
isc | isc | spdx license identifier isc
mpl-2.0 | mpl | spdx license identifier mpl 2 0
mpl-1.1 | mpl | spdx license identifier mpl 1 1
epl-2.0 | epl | spdx license identifier epl 2 0
epl-1.0 | epl | spdx license identifier epl 1 0
eupl-1.2 | eupl | spdx license identifier eupl 1 2
cddl-1.0 | cddl | spdx license identifier cddl 1 0
cddl-1.1 | cddl | spdx license identifier cddl 1 1
cpl-1.0 | cpl | spdx license identifier cpl 1 0
bsl-1.0 | bsl | spdx license identifier bsl 1 0
busl-1.1 | busl | spdx license identifier busl 1 1
cc0-1.0 | cc0 | spdx license identifier cc0 1 0
cc-by-nc-nd | cc | spdx license identifier cc by nc nd [1234] [05]
cc-by-nc-sa | cc | spdx license identifier cc by nc sa [1234] [05]
cc-by-nc | cc | spdx license identifier cc by nc [1234] [05]
cc-by-nd | cc | spdx license identifier cc by nd [1234] [05]
cc-by-sa | cc | spdx license identifier cc by sa [1234] [05]
cc-by | cc | spdx license identifier cc by [1234] [05]
unlicense | unlicense | spdx license identifier unlicense
wtfpl | wtfpl | spdx license identifier wtfpl
zlib | zlib | spdx license identifier zlib
artistic-2.0 | artistic | spdx license identifier artistic 2 0
artistic-1.0 | artistic | spdx license identifier artistic 1 0(?: perl)?
python-2.0 | python | spdx license identifier python 2 0
postgresql | postgresql | spdx license identifier postgresql
ofl-1.1 | ofl | spdx license identifier ofl 1 1
odbl-1.0 | odbl | spdx license identifier odbl 1 0
ecl-2.0 | ecl | spdx license identifier ecl 2 0
ncsa | ncsa | spdx license identifier ncsa
upl-1.0 | upl | spdx license identifier upl 1 0
sspl-1.0 | sspl | spdx license identifier sspl 1 0
x11 | x11 | spdx license identifier x11
"""

# Sentences that only the licence text itself or a grant under it holds.
GRANTS = """
apache-2.0 | apache | licensed under the apache license version 2 0(?: the license you may not use this file except in compliance with the license)?
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | apache | you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-1.1 | apache | apache software license version 1 1
mit | sublicense | permission is hereby granted free of charge to any person obtaining a copy of this software(?: \\S+){0,30} sublicense and or sell copies of the software
mit | mit | (?:released|licensed|distributed|available|published|provided) under the(?: terms of the)? mit licen[cs]e
mit | mit | under the terms of the mit licen[cs]e
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause | endorse | neither the names? of(?: \\S+){1,12} may be used to endorse or promote products derived from this software
bsd-2-clause | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | bsd | (?:released|licensed|distributed|available) under the(?: terms of the)? (?:3 clause|three clause|new|modified|revised) bsd licen[cs]e
bsd-2-clause | bsd | (?:released|licensed|distributed|available) under the(?: terms of the)? (?:2 clause|two clause|simplified|freebsd) bsd licen[cs]e
bsd | bsd | (?:released|licensed|distributed|available) under the(?: terms of the| a)? bsd(?: style)? licen[cs]e
agpl-3.0 | affero | gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 3(?: of the license)?(?: or at your option any later version| or later)?
lgpl-3.0 | lesser | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 3(?: of the license)?(?: or at your option any later version| or later)?
lgpl-2.1 | lesser | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 2 1(?: of the license)?(?: or at your option any later version| or later)?
lgpl-2.0 | library | gnu library general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 2(?: of the license)?(?: or at your option any later version| or later)?
gpl-3.0 | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 3(?: of the license)?(?: or at your option any later version| or later)?
gpl-2.0 | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: v| version)? 2(?: of the license)?(?: or at your option any later version| or later)?
gpl | gnu | you can redistribute it and or modify it under the terms of the gnu general public license
gpl | gnu | you should have received a copy of the gnu general public license
lgpl | gnu | you should have received a copy of the gnu (?:lesser|library) general public license
agpl | gnu | you should have received a copy of the gnu affero general public license
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | mpl | if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1 | mozilla | subject to the mozilla public license version 1 1
epl-2.0 | eclipse | made available under the terms of the eclipse public license (?:v |version )?2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license (?:v |version )?1 0
eupl-1.2 | eupl | licensed under the eupl(?: version)? 1 2
cddl-1.0 | cddl | subject to the terms of the common development and distribution license(?: the license)?(?: \\S+){0,6} cddl
bsl-1.0 | boost | distributed under the boost software license version 1 0
busl-1.1 | business | use of this software is governed by the business source license
cc0-1.0 | waived | to the extent possible under law(?: \\S+){1,12} waived all copyright and related or neighboring rights
cc-by-nc-nd | noncommercial | creative commons attribution noncommercial noderiv(?:ative)?s(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc-sa | noncommercial | creative commons attribution noncommercial sharealike(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc | noncommercial | creative commons attribution noncommercial(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nd | creative | creative commons attribution noderiv(?:ative)?s(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-sa | sharealike | creative commons attribution sharealike(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-sa | alike | creative commons attribution share alike(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by | creative | creative commons attribution(?: [1234] [05])?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1234] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1234] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1234] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1234] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1234] [05])?
cc-by | creativecommons | creativecommons org licenses by(?: [1234] [05])?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public license
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
artistic-1.0 | artistic | under the same terms as perl itself(?: \\S+){0,12} artistic license
perl | perl | (?:under|on) the same terms as perl(?: itself)?
python-2.0 | python | python software foundation license version 2
postgresql | regents | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement(?: \\S+){0,60} regents
ofl-1.1 | sil | licensed under the sil open font license version 1 1
odbl-1.0 | database | made available under the open database license
pddl-1.0 | dedication | made available under the public domain dedication and license
odc-by-1.0 | commons | made available under the open data commons attribution license
ogl-3.0 | government | contains public sector information licensed under the open government licence v3 0
ogl | government | licensed under the open government licence
etalab-2.0 | ouverte | licence ouverte(?: etalab)?(?: version)? 2 0
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung(?: version)? 2 0
dl-de-zero-2.0 | datenlizenz | datenlizenz deutschland zero(?: version)? 2 0
ncsa | illinois | university of illinois ncsa open source license
ms-pl | microsoft | licensed under the microsoft public license
ms-rl | microsoft | licensed under the microsoft reciprocal license
sspl-1.0 | server | server side public license(?: version)? 1
elastic-2.0 | elastic | licensed under the elastic license 2 0
openrail | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: licen[cs]e)?
llama | llama | llama [0-9]+(?: [0-9]+)? community license
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: \\S+){0,12} (?:is )?strictly prohibited
proprietary | permission | no part of this (?:publication|work|book|document|site) may be reproduced(?: \\S+){0,40} without(?: the)?(?: prior)?(?: written)? permission
"""

# Names of licences with or without their version.
NAMES = """
apache-2.0 | apache | apache(?: software)?(?: public)? licen[cs]e(?: v| version)? ?2(?: 0)?
apache-2.0 | apache | apache(?: v)? 2 0(?: licen[cs]ed?)?
apache-2.0 | asl | asl 2 0
apache | apache | apache(?: software)? licen[cs]e
mit-0 | attribution | mit no attribution
mit | mit | mit x11 licen[cs]e
mit | expat | expat licen[cs]e
mit | mit | (?:the )?mit(?: style| open source)? licen[cs]ed?
mit | mit | licen[cs]e mit
agpl-3.0 | agpl | agpl(?: v| version)? ?3(?: 0)?(?: only| or later)?
agpl-3.0 | agplv3 | agplv3
agpl | affero | (?:gnu )?affero general public licen[cs]e
agpl | agpl | (?:gnu )?agpl
lgpl-3.0 | lgpl | lgpl(?: v| version)? ?3(?: 0)?(?: only| or later)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgpl | lgpl(?: v| version)? ?2 1(?: only| or later)?
lgpl-2.0 | lgpl | lgpl(?: v| version)? ?2(?: 0)?(?: only| or later)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl | library | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | (?:gnu )?lgpl
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gpl | (?:gnu )?gpl(?: v| version)? ?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl(?: v| version)? ?2(?: 0)?(?: only| or later)?
gpl-3.0 | general | general public licen[cs]e(?: v| version) ?3(?: 0)?
gpl-2.0 | general | general public licen[cs]e(?: v| version) ?2(?: 0)?
gpl | gpl | (?:gnu )?gpl
gfdl | documentation | (?:gnu )?free documentation licen[cs]e(?: version)?(?: 1 [123])?
gfdl | gfdl | gfdl(?: 1 [123])?
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
0bsd | 0bsd | 0bsd(?: licen[cs]e)?
0bsd | bsd | (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd | bsd | bsd(?: style| like)? licen[cs]ed?
isc | isc | isc(?: style)? licen[cs]e
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: v| version)? ?1 1
mpl | mozilla | mozilla public licen[cs]e
mpl-2.0 | mpl | mpl(?: v| version)? ?2(?: 0)?
mpl-1.1 | mpl | mpl(?: v| version)? ?1 1
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: v| version)?(?: 1 0)?
epl-2.0 | epl | epl(?: v| version)? ?2(?: 0)?
epl-1.0 | epl | epl(?: v| version)? ?1(?: 0)?
eupl | eupl | eupl(?: v| version)?(?: 1 [012])?
eupl | european | european union public licen[cs]e(?: v| version)?(?: 1 [012])?
cddl | distribution | common development and distribution licen[cs]e
cddl | cddl | cddl(?: 1 [01])?
cpl-1.0 | common | common public licen[cs]e(?: v| version)?(?: 1 0)?
cpal-1.0 | common | common public attribution licen[cs]e(?: version)?(?: 1 0)?
bsl-1.0 | boost | boost software licen[cs]e(?: version)?(?: 1 0)?
busl-1.1 | business | business source licen[cs]e(?: version)?(?: 1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 | zero | creative commons zero(?: v1 0| 1 0)?(?: universal)?
cc-by-nc-nd | cc | cc by nc nd(?: [1234] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1234] [05])?
cc-by-nc | cc | cc by nc(?: [1234] [05])?
cc-by-nd | cc | cc by nd(?: [1234] [05])?
cc-by-sa | cc | cc by sa(?: [1234] [05])?
cc-by | cc | cc by [1234] [05]
cc | creative | creative commons(?: public)? licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl(?: v?2)?
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e(?: v| version)? ?2(?: 0)?
artistic | artistic | artistic licen[cs]e
python-2.0 | python | python(?: software foundation)? licen[cs]e
psf | psf | psf licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
php-3.01 | php | php licen[cs]e(?: version)?(?: 3 01)?
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
openssl | openssl | openssl licen[cs]e
curl | curl | curl licen[cs]e
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odbl-1.0 | database | open database licen[cs]e
odc-by-1.0 | odc | odc by(?: 1 0)?
ogl | government | open government licen[cs]e(?: v3 0)?
ecl-2.0 | educational | educational community licen[cs]e(?: version)?(?: 2 0)?
afl-3.0 | academic | academic free licen[cs]e(?: version)?(?: 3 0)?
osl-3.0 | osl | osl 3 0
osl-3.0 | open | open software licen[cs]e(?: version)?(?: 3 0)
qpl-1.0 | qpl | qpl(?: 1 0)?
qpl-1.0 | q | q public licen[cs]e
ncsa | ncsa | (?:illinois )?ncsa(?: open source)? licen[cs]e
upl-1.0 | universal | universal permissive licen[cs]e(?: version)?(?: 1 0)?
ms-pl | ms | ms pl
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e(?: version)?(?: 2 0)?
ipl-1.0 | ibm | ibm public licen[cs]e(?: version)?(?: 1 0)?
mulan-2.0 | mulan | mulan (?:psl|permissive software licen[cs]e)(?: v?2)?
cecill | cecill | cecill(?: b| c)?(?: licen[cs]e)?
beerware | beerware | beerware(?: licen[cs]e)?
beerware | beer | beer ware licen[cs]e
json | evil | shall be used for good not evil
sspl-1.0 | sspl | sspl
elastic-2.0 | elastic | elastic licen[cs]e
polyform | polyform | polyform (?:noncommercial|small business|strict|shield|perimeter)(?: licen[cs]e)?
commons-clause | clause | commons clause
x11 | x11 | x11 licen[cs]e
"""

# Phrases that tell of rights without naming a licence.
HINTS = """
public-domain | domain | (?:released|placed|dedicated|dedicate|release)(?: \\S+){0,4} (?:in ?to|in|to) the public domain
public-domain | domain | (?:is|are) in the public domain
proprietary | proprietary | proprietary licen[cs]e
proprietary | eula | end user licen[cs]e agreement eula
proprietary | user | end user licen[cs]e agreement
non-commercial | commercial | (?:for )?non commercial (?:use|purposes) only
research-only | research | for (?:academic|non commercial)?(?: and)? ?research (?:use|purposes) only
permissive | attribution | free to use with attribution
open-source | source | open source licen[cs]e
copyleft | copyleft | copyleft
reserved | reserved | some rights reserved
reserved | reservados | todos los derechos reservados
reserved | réservés | tous droits réservés
reserved | vorbehalten | alle rechte vorbehalten
"""

# Phrases that are counted wherever they stand, also inside other detections.
PHRASES = """
gpl | general | general public license
cc-by | cc | cc by
reserved | reserved | all rights reserved
"""


def _read(lines: str, confidence: float) -> list[Rule]:
    fields = [[part.strip() for part in line.split(" | ", 2)] for line in lines.strip().splitlines()]
    return [Rule(label, keyword, pattern, confidence) for label, keyword, pattern in fields]


COUNTED = tuple(_read(PHRASES, 0.5))
RULES = (*_read(TAGS, 1.0), *_read(GRANTS, 0.95), *_read(NAMES, 0.8), *_read(HINTS, 0.4))
