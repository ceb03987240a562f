"""Default notice templates for the license scan, using their publishers' standard wording."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a license notice. Matching ignores case and punctuation.

    Without a `key`, the text must match exactly. With one, fuzzy matches are allowed as long as
    the key phrase appears verbatim; this distinguishes between versions of a license.
    """

    label: str
    text: str
    key: str | None = None


def _gnu_notice(name: str, version: str) -> str:
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version."
    )


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "gpl-2", "licensed under the GNU General Public License, version 2", "version 2"
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the GNU General Public License, version 3", "version 3"
    ),
    LicenseTemplate(
        "gpl-2",
        _gnu_notice("General Public License", "2"),
        "GNU General Public License as published by the Free Software Foundation, either version 2",
    ),
    LicenseTemplate(
        "gpl-3",
        _gnu_notice("General Public License", "3"),
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseTemplate(
        "lgpl", _gnu_notice("Lesser General Public License", "3"), "GNU Lesser"
    ),
    LicenseTemplate(
        "agpl-3", _gnu_notice("Affero General Public License", "3"), "GNU Affero"
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software",
        "hereby granted",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Redistribution",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice "
        "appear in all copies.",
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)
