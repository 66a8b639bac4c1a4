-- The characters that are stripped from text: Unicode's White_Space and U+001C to U+001F.
list_reduce(
    list_transform(
        range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
            || [8232, 8233, 8239, 8287, 12288],
        lambda code: chr(code::INT)),
    lambda text, c: text || c)
