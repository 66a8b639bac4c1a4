-- The different non-empty codes in `promotion_ids`.
list_distinct(list_filter(
    list_transform(string_split(promotion_ids, ','), lambda piece: trim(piece, $whitespace)),
    lambda piece: piece <> ''))
