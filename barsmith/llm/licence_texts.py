"""Licence templates: short notices and, where a licence is short, its whole text."""


def gnu(name: str, version: str) -> tuple[str, ...]:
    """The notices of a GNU licence, for programs and for libraries."""
    return (
        f"This work is licensed under the GNU {name}, version {version}.",
        *(f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
        {name} as published by the Free Software Foundation, either version {version} of the License, or
        (at your option) any later version.""" for work in ("program", "library")),
    )


def creative_commons(short: str, name: str, version: str, area: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {area} License.",
    )


#: Close relatives are all listed, so that each text finds its own licence and not the next best.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    "GPL-3.0": gnu("General Public License", "3"),
    "GPL-2.0": gnu("General Public License", "2"),
    "LGPL-3.0": gnu("Lesser General Public License", "3"),
    "LGPL-2.1": gnu("Lesser General Public License", "2.1"),
    "LGPL-2.0": gnu("Library General Public License", "2"),
    "AGPL-3.0": gnu("Affero General Public License", "3"),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "BSD-2-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".""",
    ),
    "BSD-3-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright
        holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",
    ),
    **{
        f"CC-{short}-{version}": creative_commons(short, name, version, area)
        for version, area in (("4.0", "International"), ("3.0", "Unported")) for short, name in CREATIVE_COMMONS.items()
    },
}
