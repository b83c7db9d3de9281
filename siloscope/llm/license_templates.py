"""Templates for common license texts and their standard notices, labelled by SPDX identifier.

See :mod:`siloscope.llm.license_markup` for the markup syntax.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


_LICENSE = "<<var;name=license;match=license|licence>>"
_UNDER = (
    "<<var;name=verb;match=licensed|licenced|released|distributed|published|available|provided>> "
    f"under {_optional('the terms of')} {_optional('<<var;name=article;match=the|a|an>>')}"
)


def _version(major: int, minor: int = 0) -> str:
    numbers = [f"{major}.{minor}", *([] if minor else [str(major)])]
    variants = [
        f"{prefix}{number}"
        for prefix in ("", "v", "v. ", "version ")
        for number in numbers
    ]
    return f"<<var;name=version;match={'|'.join(variants)}>>"


_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name=files;words=1-10>> to deal in the <<var;name=work;match=Software|Materials>> without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the <<var;name=work;match=Software|Materials>>, and to
permit persons to whom the <<var;name=work;match=Software is|Materials are>> furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial
portions of the <<var;name=work;match=Software|Materials>>.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<var;name=bullet;words=0-1>> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
<<var;name=bullet;words=0-1>> Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
<<var;name=bullet;words=0-1>> Neither the name of <<var;name=holder;words=1-12>> nor the names of
its contributors may be used to endorse or promote products derived from this software without
specific prior written permission.
"""

_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <<var;name=holder;words=1-12>> "AS IS"'

_APACHE_HEADER = f"{_UNDER} Apache {_optional(_LICENSE)} {_version(2)} " + _optional(
    '(the "License"); you may not use this file except in compliance with the License.'
)

_MPL_HEADER = f"""
This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE}, {_version(2)}.
{_optional("If a copy of the MPL was not distributed with this file, You can obtain one at")}
"""

_ALL_RIGHTS_RESERVED = (
    _optional("Copyright <<var;name=holder;words=1-12>>") + "All rights reserved."
)

# Name and (major, minor) versions of each GNU license.
_GNU = {
    "gpl": ("General Public", [(2, 0), (3, 0)]),
    "lgpl": ("Lesser General Public", [(2, 1), (3, 0)]),
    "agpl": ("Affero General Public", [(3, 0)]),
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "<<var;name=condition;match=NonCommercial|Non-Commercial>>",
    "nd": "<<var;name=condition;match=NoDerivatives|NoDerivs|No Derivatives>>",
    "sa": "<<var;name=condition;match=ShareAlike|Share-Alike>>",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _gnu_templates():
    for short_name, (name, versions) in _GNU.items():
        for major, minor in versions:
            label = f"{short_name}-{major}.{minor}"
            version = _version(major, minor)
            title = (
                f"<<var;name=title;match={name} License|{name} Licence|{short_name}>>"
            )
            yield label, f"{_UNDER} {_optional('GNU')} {title} {version}"
            yield label, (
                f"you can redistribute it and/or modify it under the terms of the GNU {title} as "
                f"published by the Free Software Foundation, {_optional('either')} {version} "
                + _optional("of the License, or (at your option) any later version.")
            )


def _creative_commons_templates():
    for short_name in _CC_LICENSES:
        name = " ".join(
            _CC_CONDITIONS[condition] for condition in short_name.split("-")
        )
        for major in (3, 4):
            yield f"cc-{short_name}-{major}.0", f"{_UNDER} CC {short_name} {_version(major)}"
            yield f"cc-{short_name}-{major}.0", f"{_UNDER} Creative Commons {name} {_version(major)}"


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", _APACHE_HEADER),
    ("mpl-2.0", _MPL_HEADER),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0-1.0",
        f"{_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0 Universal')}",
    ),
    ("all-rights-reserved", _ALL_RIGHTS_RESERVED),
    *_gnu_templates(),
    *_creative_commons_templates(),
)

# Phrases that only mention a license family by name.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
