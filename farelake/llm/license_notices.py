"""Phrases and notice templates used for license detection."""

# Phrases matched as exact word sequences, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and distinctive sentences of common licenses, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "Licensed under the GNU General Public License, version 2": "gpl-2.0",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the "
    "GNU Free Documentation License": "gfdl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, "
    "v. 2.0": "mpl-2.0",
    "made available under the terms of the Eclipse Public License": "epl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "No part of this publication may be reproduced, distributed, or transmitted in any form or by "
    "any means without the prior written permission of the publisher": "reserved",
}
