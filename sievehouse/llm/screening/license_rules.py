"""License detection rules, in priority order.

Patterns match whole words in normalized text: lowercase words joined by single spaces, without ASCII punctuation.
For example, "GPL-2.0+" becomes "gpl 2 0". A rule is only evaluated on texts that contain all of its keywords, so
every match of its pattern must contain them. Labels follow SPDX short identifiers, without a trailing ".0".
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Unlabeled rules only suppress other matches; pinned labels are never suppressed."""

    label: str | None
    keywords: list[str]
    pattern: str
    confidence: float
    pinned: bool = False


def _build_rule_tier(
    confidence: float, *rules: tuple[str | None, str, str], pinned: bool = False
) -> list[Rule]:
    return [
        Rule(label, keywords.split(), pattern, confidence, pinned)
        for label, keywords, pattern in rules
    ]


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GRANTED = "(?:licen[sc]ed|released|distributed|published|available)"
_FREE_OF_CHARGE = (
    "permission is hereby granted free of charge to any person obtaining a copy"
)
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?later(?: version)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_CC_BY = "(?:creative commons )?attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

_SUPPRESSION_RULES = _build_rule_tier(
    0.0,
    (
        None,
        "not under",
        f"not {_GRANTED} under (?:the |an? )?(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl)",
    ),
    (
        None,
        "longer under",
        f"no longer {_GRANTED} under (?:the |an? )?(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl)",
    ),
    (
        None,
        "compatible",
        f"compatible with (?:the )?(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl)",
    ),
    (
        None,
        "incompatible",
        f"incompatible with (?:the )?(?:[^ ]+ ){{0,4}}?(?:{_LICENSE}|[al]?gpl)",
    ),
    (None, "not domain", "not (?:yet )?in the public domain"),
    (
        None,
        "artistic",
        f"(?:take|takes|taken|took|taking|some|much|little) artistic {_LICENSE}",
    ),
)

_LICENSE_TEXT_RULES = _build_rule_tier(
    1.0,
    ("mit", "hereby obtaining", _FREE_OF_CHARGE),
    (
        "mit",
        "substantial portions",
        "notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "may (?:not )?be used to endorse or promote products derived from this",
    ),
    (
        "bsd-3-clause-clear",
        "patent express",
        "no express or implied licen[sc]es to any party s patent rights",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache-2",
        "compliance except",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2",
        "apache asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache includes",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "mpl-2",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "gpl-3",
        "copyleft general",
        f"the gnu general public {_LICENSE} is a free copyleft {_LICENSE}",
    ),
    (
        "agpl-3",
        "cooperation server",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization obtaining",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("ofl-1.1", "font obtaining", f"{_FREE_OF_CHARGE} of the font"),
    ("beerware", "beer return", "you can buy me a beer in return"),
    ("json", "good evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "fee agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "hpnd",
        "supporting notice",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "fsfap",
        "royalty medium",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fair",
        "instrument retained",
        "usage of the works is permitted provided that this instrument is retained",
    ),
)

_EXCEPTION_RULES = _build_rule_tier(
    0.95,
    ("classpath-exception-2", "classpath", "classpath exception(?: 2 0)?"),
    ("gcc-exception", "gcc exception", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("bison-exception", "bison exception", "bison (?:parser skeleton )?exception"),
    ("font-exception-2", "font exception", "font (?:embedding )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    (
        "commons-clause",
        "commons clause",
        f"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
    ),
)

_URL_RULES = _build_rule_tier(
    0.95,
    ("cc-by-nc-nd-4", "creativecommons", f"{_CC_URL} by nc nd 4 0"),
    ("cc-by-nc-sa-4", "creativecommons", f"{_CC_URL} by nc sa 4 0"),
    ("cc-by-nc-4", "creativecommons", f"{_CC_URL} by nc 4 0"),
    ("cc-by-nd-4", "creativecommons", f"{_CC_URL} by nd 4 0"),
    ("cc-by-sa-4", "creativecommons", f"{_CC_URL} by sa 4 0"),
    ("cc-by-sa-3", "creativecommons", f"{_CC_URL} by sa 3 0"),
    ("cc-by-4", "creativecommons", f"{_CC_URL} by 4 0"),
    ("cc-by-3", "creativecommons", f"{_CC_URL} by 3 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("agpl-3", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-3", "gnu org", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse org", "eclipse org legal epl v10"),
    ("bsl-1", "boost org", "boost org license 1 0"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl-1.1", "sil ofl", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
)

_VERSIONED_NAME_RULES = _build_rule_tier(
    0.9,
    (
        "agpl-3-or-later",
        "affero later",
        f"{_AGPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3", "affero", f"{_AGPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3-or-later",
        "general later",
        f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "general later",
        f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-2-or-later",
        "general later",
        f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-3", "general public", f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "general public", f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}2 1"),
    ("lgpl-2", "general public", f"{_LGPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-3-or-later",
        "general later",
        f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "general later",
        f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3", "general public", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "general public", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-1", "general public", f"{_GPL} {_BY_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-3", "general version", f"version 3 of the {_GPL}"),
    ("gpl-2", "general version", f"version 2 of the {_GPL}"),
    ("gfdl-1.3", "free documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "free documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "free documentation", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    (
        "apache-2",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "eupl-1.2",
        "european union",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european union",
        f"european union public {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.1",
        "development distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1",
        "development distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "afl-3",
        "academic free",
        f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "osl-3",
        "open software",
        f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "ecl-2",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("ofl-1.1", "font open", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[a-c]?",
    ),
    ("busl-1.1", "business source", f"business source {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("php-3", "php", f"php {_LICENSE} {_VERSION_PREFIX}3(?: 01?)?"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
    (
        "mulanpsl-2",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cc-by-nc-nd-4", "attribution", f"{_CC_BY} {_NC} {_ND} 4 0"),
    ("cc-by-nc-nd-3", "attribution", f"{_CC_BY} {_NC} {_ND} 3 0"),
    ("cc-by-nc-sa-4", "attribution", f"{_CC_BY} {_NC} {_SA} 4 0"),
    ("cc-by-nc-sa-3", "attribution", f"{_CC_BY} {_NC} {_SA} 3 0"),
    ("cc-by-nc-4", "attribution", f"{_CC_BY} {_NC} 4 0"),
    ("cc-by-nc-3", "attribution", f"{_CC_BY} {_NC} 3 0"),
    ("cc-by-nd-4", "attribution", f"{_CC_BY} {_ND} 4 0"),
    ("cc-by-nd-3", "attribution", f"{_CC_BY} {_ND} 3 0"),
    ("cc-by-sa-4", "attribution", f"{_CC_BY} {_SA} (?:{_LICENSE} )?4 0"),
    ("cc-by-sa-3", "attribution", f"{_CC_BY} {_SA} (?:{_LICENSE} )?3 0"),
    ("cc-by-4", "attribution", f"{_CC_BY} (?:{_LICENSE} )?4 0"),
    ("cc-by-3", "attribution", f"{_CC_BY} (?:{_LICENSE} )?3 0"),
)

_VERSIONED_SHORT_NAME_RULES = _build_rule_tier(
    0.85,
    ("agpl-3-or-later", "agpl later", f"agpl {_VERSION_PREFIX}3(?: 0)? or later"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3", "agplv3", "agplv3"),
    ("lgpl-3-or-later", "lgpl later", f"lgpl {_VERSION_PREFIX}3(?: 0)? or later"),
    ("lgpl-2.1-or-later", "lgpl later", f"lgpl {_VERSION_PREFIX}2 1 or later"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("gpl-3-or-later", "gpl later", f"gpl {_VERSION_PREFIX}3(?: 0)? or later"),
    ("gpl-2-or-later", "gpl later", f"gpl {_VERSION_PREFIX}2(?: 0)? or later"),
    ("gpl-3-or-later", "gplv3 later", "gplv3 or later"),
    ("gpl-2-or-later", "gplv2 later", "gplv2 or later"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-2", "gplv2", "gplv2"),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? licen[sc]ed?"),
    ("apache-2", "apache", f"(?:{_LICENSE}|identifier|under) apache 2 0"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mit-0", "mit spdx", "spdx license identifier mit 0"),
    ("mit", "mit spdx", "spdx license identifier mit"),
    ("isc", "isc spdx", "spdx license identifier isc"),
    ("zlib", "zlib spdx", "spdx license identifier zlib"),
    ("bsd-4-clause", "bsd clause", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("bsd-3-clause", "bsd clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-2-clause", "bsd clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("0bsd", "bsd zero", "(?:bsd zero clause|zero clause bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION_PREFIX}1 3"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cdla-permissive", "cdla", "cdla permissive(?: [12] 0)?"),
    ("cdla-sharing", "cdla", "cdla sharing(?: 1 0)?"),
    ("cc-by-nc-nd-4", "cc nc", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-3", "cc nc", "cc by nc nd 3 0"),
    ("cc-by-nc-sa-4", "cc nc", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-3", "cc nc", "cc by nc sa 3 0"),
    ("cc-by-nc-4", "cc nc", "cc by nc 4 0"),
    ("cc-by-nc-3", "cc nc", "cc by nc 3 0"),
    ("cc-by-nd-4", "cc nd", "cc by nd 4 0"),
    ("cc-by-nd-3", "cc nd", "cc by nd 3 0"),
    ("cc-by-sa-4", "cc sa", "cc by sa 4 0"),
    ("cc-by-sa-3", "cc sa", "cc by sa 3 0"),
    ("cc-by-sa-2", "cc sa", "cc by sa 2 0"),
    ("cc-by-4", "cc", "cc by 4 0"),
    ("cc-by-3", "cc", "cc by 3 0"),
    ("cc-by-2", "cc", "cc by 2 0"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
)

_STOCK_PHRASE_RULES = _build_rule_tier(
    0.8,
    ("mit", "mit license", "under the mit license"),
    ("apache-2", "apache license", "apache license version 2"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    pinned=True,
)

_NAME_RULES = _build_rule_tier(
    0.7,
    ("agpl", "affero", _AGPL),
    ("lgpl", "general public", _LGPL),
    ("gpl", "general public", _GPL),
    ("gfdl", "free documentation", _GFDL),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("mit", "mit license", "(?:mit (?:style )?license|license mit)"),
    ("mit", "mit licence", "(?:mit (?:style )?licence|licence mit)"),
    ("mit", "mit licensed", "(?:mit licensed|licensed under mit)"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-4-clause", "bsd original", f"original bsd {_LICENSE}"),
    ("bsd", "bsd", "bsd (?:style |like )?licen[sc]ed?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common public", f"common public {_LICENSE}"),
    ("cpal-1", "common attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple source", f"apple public source {_LICENSE}"),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("upl-1", "universal permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font open", f"(?:sil )?open font {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl-1", "server side", f"server side public {_LICENSE}"),
    ("busl", "business source", f"business source {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("odbl-1", "open database", f"open database {_LICENSE}"),
    ("odc-by-1", "commons data", f"open data commons attribution {_LICENSE}"),
    ("pddl-1", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("ogl", "open government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art libre", "licence art libre"),
    ("cc-by-nc-nd", "attribution", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"{_CC_BY} {_NC}"),
    ("cc-by-nd", "attribution", f"{_CC_BY} {_ND}"),
    ("cc-by-sa", "attribution", f"{_CC_BY} {_SA}"),
    ("cc-by", "attribution commons", "creative commons attribution"),
    ("cc0-1", "commons zero", "creative commons zero"),
    ("cc-by-nc-nd", "cc nc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-sa", "cc sa", "cc by sa"),
)

_HINT_RULES = _build_rule_tier(
    0.4,
    ("cc-by", "cc", "cc by"),
    ("cc", "creative commons", f"creative commons {_LICENSE}"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "(?:(?:gnu|the) gpl|gpl licen[sc]ed?)"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill"),
    ("odbl-1", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("openrail", "openrail", "openrail"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "known copyright", "no known copyright restrictions"),
    ("non-commercial", "use only", f"for (?:personal )?(?:and )?{_NC} use only"),
    (
        "non-commercial",
        "purposes only",
        "for (?:research|educational|academic) purposes only",
    ),
    (
        "proprietary",
        "proprietary confidential",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "user agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "copying prohibited",
        "unauthori[sz]ed copying (?:[^ ]+ ){0,8}?prohibited",
    ),
    (
        "proprietary",
        "reproduced part",
        "no part of this (?:[^ ]+ ){1,3}?may be reproduced",
    ),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
)

RULES = (
    *_SUPPRESSION_RULES,
    *_LICENSE_TEXT_RULES,
    *_EXCEPTION_RULES,
    *_URL_RULES,
    *_VERSIONED_NAME_RULES,
    *_VERSIONED_SHORT_NAME_RULES,
    *_STOCK_PHRASE_RULES,
    *_NAME_RULES,
    *_HINT_RULES,
)
