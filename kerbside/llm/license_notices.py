"""Templates for detecting common licence names and notices, as (label, template) pairs."""

# Licence family names, matched anywhere in the text.
FAMILY_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_OPTIONAL_THE = "<<beginOptional>> the <<endOptional>>"
_LICENSE_VARIABLE = '<<var;name="license";match="licen[cs]e">>'
_UNDER_TERMS_CLAUSE = (
    f"under <<beginOptional>> the terms of <<endOptional>> {_OPTIONAL_THE}"
)
_FSF_CLAUSE = (
    "<<beginOptional>> as published by the Free Software Foundation "
    "<<beginOptional>> either <<endOptional>> <<endOptional>>"
)
_GNU_LICENSES = (
    ("gpl-2.0", "General", "2( 0)?"),
    ("gpl-3.0", "General", "3( 0)?"),
    ("lgpl-2.1", "Lesser General", "2 1"),
    ("lgpl-3.0", "Lesser General", "3( 0)?"),
    ("agpl-3.0", "Affero General", "3( 0)?"),
)
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _version_variable(version_pattern: str) -> str:
    return f'<<var;name="version";match="(version |v ?)?{version_pattern}">>'


def _expand_cc_name(code: str) -> str:
    return "Creative Commons " + " ".join(_CC_TERMS[term] for term in code.split("-"))


# Standard notices and grant clauses for specific licences, labelled with their SPDX identifiers.
NOTICE_TEMPLATES = (
    (
        "apache-2.0",
        f"{_UNDER_TERMS_CLAUSE} Apache {_LICENSE_VARIABLE}, {_version_variable('2( 0)?')}",
    ),
    ("mpl-2.0", f"Mozilla Public {_LICENSE_VARIABLE}, {_version_variable('2( 0)?')}"),
    *(
        (
            label,
            f"{_UNDER_TERMS_CLAUSE} GNU {variant} Public {_LICENSE_VARIABLE} {_FSF_CLAUSE} {_version_variable(version_pattern)}",
        )
        for label, variant, version_pattern in _GNU_LICENSES
    ),
    *(
        (f"cc-{code}-{major}.0", f"{name} {_version_variable(f'{major} 0')}")
        for code in _CC_LICENSES
        for name in (f"CC {code}", _expand_cc_name(code))
        for major in (3, 4)
    ),
    ("cc0-1.0", f"CC0 {_version_variable('1 0')}"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="files";match="this .+">>, to deal in the
        <<var;name="work";match="software|materials">> without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the <<var;name="work";match="software|materials">>, and to permit persons to
        whom the <<var;name="work";match="software is|materials are">> furnished to do so, subject
        to the following conditions""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:
        <<var;name="bullet";match=".{0,2}">> Redistributions of source code must retain the
        <<beginOptional>> above <<endOptional>> copyright notice, this list of conditions and the
        following disclaimer.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "all-rights-reserved",
        """<<beginOptional>> Copyright <<var;name="holder";match=".+">> <<endOptional>>
        All rights reserved.""",
    ),
)
