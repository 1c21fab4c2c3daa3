"""Notices by which texts state their license: the lower-case words of each, without punctuation.

name is a pattern of the words that tell the license apart from others with much the same notice;
a match must hold them.  It is empty where the notice as a whole is that of one license.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    name: str = ""


GNU = "under the terms of the gnu {} as published by the free software foundation either version {}"
CREATIVE_COMMONS = "this work is licensed under a creative commons {} {} 0 international license"


def _gnu(label: str, name: str, version: str) -> list[Notice]:
    end = "" if " " in version else "(?! 1)"  # version 2 is not version 2.1
    return [
        Notice(label, f"licensed under the gnu {name} version {version}", f"gnu {name} (?:.* )?{version}{end}"),
        Notice(label, GNU.format(name, version), f"gnu {name} .*version {version}{end}"),
    ]


def _creative_commons(kind: str, name: str) -> list[Notice]:
    short = kind.replace("-", " ")
    return [
        Notice(f"cc-{kind}-4.0", f"licensed under cc {short} 4 0", f"cc {short} (?:version |v )?4"),
        *[Notice(f"cc-{kind}-{v}.0", CREATIVE_COMMONS.format(name, v), f"commons {name} {v}") for v in (3, 4)],
    ]


NOTICES = [
    *_gnu("gpl-2.0", "general public license", "2"),
    *_gnu("gpl-3.0", "general public license", "3"),
    *_gnu("lgpl-2.1", "lesser general public license", "2 1"),
    *_gnu("lgpl-3.0", "lesser general public license", "3"),
    *_gnu("agpl-3.0", "affero general public license", "3"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache (?:.* )?2"),
    Notice("mit-notice", "released under the mit license", "mit"),
    Notice("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of "
                        "this software and associated documentation files", "associated"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are "
                  "permitted provided that the following conditions are met"),
    Notice("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written permission"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors "
                   "be held liable for any damages arising from the use of this software"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    Notice("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla (?:.* )?1 1"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla (?:.* )?2"),
    Notice("epl-1.0", "made available under the terms of the eclipse public license v 1 0", "eclipse (?:.* )?1"),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse (?:.* )?2"),
    Notice("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license",
           "common development"),
    Notice("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", "open font"),
    Notice("cc0-1.0", "to the extent possible under law has waived all copyright and related or neighboring rights to this work"),
    *_creative_commons("by", "attribution"),
    *_creative_commons("by-sa", "attribution sharealike"),
    *_creative_commons("by-nc", "attribution noncommercial"),
    *_creative_commons("by-nd", "attribution noderivatives"),
    *_creative_commons("by-nc-sa", "attribution noncommercial sharealike"),
    *_creative_commons("by-nc-nd", "attribution noncommercial noderivatives"),
]
