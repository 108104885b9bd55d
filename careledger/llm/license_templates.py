"""Names and notice templates for common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Templates in a ``family`` are similar, so a block is labelled by the best match."""

    label: str
    family: str
    text: str


# Maps each license name to its label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)
_CC_NOTICE = "licensed under a Creative Commons {} 4.0 International License"

# Official license notices and their common short forms.
LICENSE_TEMPLATES = (
    LicenseTemplate("agpl", "gnu", _GNU_NOTICE.format("Affero General")),
    LicenseTemplate("gpl", "gnu", _GNU_NOTICE.format("General")),
    LicenseTemplate(
        "gpl-2.0", "gnu", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "gpl-3.0", "gnu", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate("lgpl", "gnu", _GNU_NOTICE.format("Lesser General")),
    LicenseTemplate(
        "apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache-2.0",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by-4.0", "cc", "Licensed under CC BY 4.0"),
    LicenseTemplate("cc-by-4.0", "cc", _CC_NOTICE.format("Attribution")),
    LicenseTemplate("cc-by-nc-4.0", "cc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc-4.0", "cc", _CC_NOTICE.format("Attribution-NonCommercial")
    ),
    LicenseTemplate("cc-by-sa-4.0", "cc", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "cc", _CC_NOTICE.format("Attribution-ShareAlike")),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("reserved", "reserved", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
