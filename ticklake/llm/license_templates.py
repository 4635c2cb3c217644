"""Licence texts as templates with optional and replaceable regions.

The markup follows the public template form of licence lists: words between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and ``<<var;n>>`` stands for up
to ``n`` words of any wording. Everything else must match word for word. Labels that end in
``-text`` stand for the whole terms of a licence, so a text that adds or drops a condition has
none of them. The other labels stand for short notices.
"""

from ticklake.llm.license_texts import APACHE_2, CC0_1, GPL_2, GPL_3, MPL_2

_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met <<beginOptional>>1<<endOptional>> redistributions of source code must retain the above copyright notice "
    "this list of conditions and the following disclaimer <<beginOptional>>2<<endOptional>> redistributions in binary form must "
    "reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution ")
_BSD_NAMES = (
    "<<beginOptional>>3<<endOptional>> neither the name of <<var;20>> nor the names of <<var;4>> contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission ")
_BSD_END = (
    "this software is provided by <<var;20>> as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<var;20>> be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
    "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
    "advised of the possibility of such damage")

#: Phrases whose every place counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices and licence texts by label.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license <<beginOptional>>version<<endOptional>> 2.0",
        "apache license version 2.0 <<beginOptional>>january 2004<<endOptional>>",
    ],
    "apache-2.0-text": [APACHE_2],
    "bsd": ["licensed under the <<var;2>> bsd license"],
    "bsd-2-clause-text": [_BSD_START + _BSD_END],
    "bsd-3-clause-text": [_BSD_START + _BSD_NAMES + _BSD_END],
    "cc-by-nc": ["<<beginOptional>>licensed under<<endOptional>> cc by nc <<beginOptional>>4.0<<endOptional>>"],
    "cc-by-sa": [
        "cc by sa <<beginOptional>>4.0<<endOptional>>",
        "creative commons attribution sharealike <<beginOptional>>4.0<<endOptional>>",
        "creative commons attribution share alike <<beginOptional>>4.0<<endOptional>>",
    ],
    "cc0": ["cc0 1.0 <<beginOptional>>universal<<endOptional>>"],
    "cc0-text": [CC0_1],
    "copyright": ["copyright <<beginOptional>>c<<endOptional>> <<var;8>> all rights reserved"],
    "gpl-notice": [
        "licensed under the <<beginOptional>>gnu<<endOptional>> general public license <<beginOptional>>version <<var;1>><<endOptional>>",
        "you can redistribute it and or modify it under the terms of the gnu <<beginOptional>>lesser<<endOptional>> general public license",
    ],
    "gpl-2.0-text": [GPL_2],
    "gpl-3.0-text": [GPL_3],
    "isc": ["under the isc license"],
    "isc-text": [
        "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided "
        "as is and <<var;20>> disclaims all warranties with regard to this software including all implied warranties of merchantability "
        "and fitness in no event shall <<var;20>> be liable for any special direct indirect or consequential damages or any damages "
        "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action "
        "arising out of or in connection with the use or performance of this software",
    ],
    "mit": ["<<beginOptional>>released<<endOptional>> under the mit license"],
    "mit-text": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the <<var;2>> to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice "
        "<<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or substantial portions of the "
        "software the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<var;20>> be liable for "
        "any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection "
        "with the software or the use or other dealings in the software",
    ],
    "mpl-2.0": ["mozilla public license <<beginOptional>>version<<endOptional>> <<beginOptional>>v<<endOptional>> 2.0"],
    "mpl-2.0-text": [MPL_2],
}
