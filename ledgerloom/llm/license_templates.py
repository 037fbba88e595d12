"""Notice templates used to identify common licences."""

RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"


def _gnu_notices(title: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {title}, version {version}.",
        f"SPDX-License-Identifier: {short_name}-{version}",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {title} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version.",
    )


def _creative_commons_notices(code: str, title: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {title} 4.0 International License.",
    )


# Templates keyed by SPDX identifier: one-line notices and the opening paragraph of the licence or
# its standard header.
LICENSE_TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_notices("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSL-1.0": (
        "SPDX-License-Identifier: BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "SPDX-License-Identifier: CC0-1.0",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "EPL-2.0": (
        "SPDX-License-Identifier: EPL-2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at",
    ),
    "EUPL-1.2": (
        "SPDX-License-Identifier: EUPL-1.2",
        "Licensed under the European Union Public Licence (EUPL), version 1.2.",
    ),
    "GPL-2.0": _gnu_notices("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "GPL", "3"),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_notices("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "LGPL", "3"),
    RIGHTS_RESERVED: ("All rights reserved.",),
    "LicenseRef-BSD": (
        "Licensed under the BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
