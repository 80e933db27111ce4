"""Report configuration: channel rules, landing exclusions and display order.

A :class:`ReportSpec` carries every business constant the first-visit report
depends on, so jobs take it as an argument instead of hard-coding values.
The defaults reproduce the published monthly report.
"""

from __future__ import annotations

from dataclasses import dataclass

# Channel labels as the property's channel grouping names them (data values).
DIRECT = "직접유입(Direct)"
BRAND_SEARCH_ADS = "브랜드검색광고(bsa)"
SEARCH_ADS = "검색광고"
ORGANIC = "자연유입(Organic Search)"
MESSAGE_ADS = "메세지광고"
BANNER_ADS = "배너광고"
REFERRAL = "추천유입(Referral)"
VIRAL = "바이럴"
UNASSIGNED = "Unassigned"


@dataclass(frozen=True)
class ChannelRule:
    """One fallback rule: a label and the values that select it.

    ``exact=True`` means both ``sources`` and ``mediums`` must match, in exact
    case (the direct rule). Otherwise either value matching, as a whole string
    and ignoring case, selects the label.
    """

    label: str
    sources: tuple[str, ...] = ()
    mediums: tuple[str, ...] = ()
    exact: bool = False


# Fallback channel rules in priority order; the first match wins.
DEFAULT_CHANNEL_RULES: tuple[ChannelRule, ...] = (
    ChannelRule(DIRECT, sources=("(direct)",), mediums=("(none)",), exact=True),
    ChannelRule(BRAND_SEARCH_ADS, sources=("brandsearch", "bsa")),
    ChannelRule(SEARCH_ADS, sources=("sa",), mediums=("cpc",)),
    ChannelRule(ORGANIC, sources=("m.search.daum", "m.search.naver", "search.zum.com"), mediums=("organic",)),
    ChannelRule(MESSAGE_ADS, sources=("lms",), mediums=("0916_mgm", "kakao_message", "lms")),
    ChannelRule(
        BANNER_ADS,
        sources=("cashslide", "criteo", "da"),
        mediums=("blind", "edn", "fb", "fbig", "gdn", "gfa", "ig", "manplus", "navercafe", "ppomppu", "sales", "sns"),
    ),
    ChannelRule(
        REFERRAL,
        sources=(
            "checkplus", "gs25", "gswelfaremall", "inicis", "kakaoplus", "localhost", "me-qr", "medialog",
            "moyo", "mvnopartners", "pay.naver", "qrcode", "recommend", "viral", "wiggle", "xpay",
        ),
        mediums=("blog", "channel", "powerblog", "powercon", "referral", "seo", "tistoryblog", "video", "상위노출"),
    ),
    ChannelRule(VIRAL, mediums=("viral",)),
)

# Landing paths (path plus query) that remove a session from the first-visit segment.
DEFAULT_EXCLUDED_PREFIXES: tuple[str, ...] = ("/bill/", "/login/rest/", "/my/", "/mypg/", "/util/pw/")
DEFAULT_EXCLUDED_PATHS: tuple[str, ...] = (
    "/api/login/after", "/api/login/easy", "/api/login/face-id", "/api/login/finger-print", "/api/login/id-pw",
    "/login", "/login/app", "/login/id-pw", "/my/main", "/util/id/find",
)

# Display order of channels: a label ranks at the first prefix it starts with, else 99.
DEFAULT_DISPLAY_PREFIXES: tuple[str, ...] = (
    "직접유입", "검색광고", "브랜드검색광고", "자연유입", "배너광고", "추천유입", "메세지광고", "Unassigned",
)
UNRANKED = 99

# The five grouping levels of the report, keyed by grouping_id() over
# (session_date, channel, source_medium).
LEVEL_BY_GROUPING_ID = {0: "detail", 1: "date_channel", 3: "date", 5: "channel", 7: "total"}


@dataclass(frozen=True)
class ReportSpec:
    """Everything that shapes the first-visit report besides the input range."""

    session_id_key: str = "ga_session_id"
    session_number_key: str = "ga_session_number"
    page_location_key: str = "page_location"
    # What to do when one of these parameters occurs twice in an event: "raise", or take the "first".
    on_duplicate: str = "raise"
    page_view_event: str = "page_view"
    # Event that counts as a conversion in channel attribution.
    conversion_event: str = "purchase"
    default_source: str = "(direct)"
    default_medium: str = "(none)"
    channel_rules: tuple[ChannelRule, ...] = DEFAULT_CHANNEL_RULES
    fallback_channel: str = UNASSIGNED
    excluded_prefixes: tuple[str, ...] = DEFAULT_EXCLUDED_PREFIXES
    excluded_paths: tuple[str, ...] = DEFAULT_EXCLUDED_PATHS
    excluded_channels: tuple[str, ...] = (VIRAL,)
    display_prefixes: tuple[str, ...] = DEFAULT_DISPLAY_PREFIXES
    time_zone: str = "Asia/Seoul"
    # Traffic struct under session_traffic_source_last_click, and whether it
    # carries an upstream channel label that overrides the rules.
    traffic_field: str = "cross_channel_campaign"
    use_upstream_channel: bool = True

    @property
    def parameter_keys(self) -> tuple[str, str, str]:
        """The event parameters that the report reads."""
        return self.session_id_key, self.session_number_key, self.page_location_key


DEFAULT_SPEC = ReportSpec()

# The superseded attribution: manually tagged campaign fields, rules always decide.
MANUAL_ATTRIBUTION_SPEC = ReportSpec(traffic_field="manual_campaign", use_upstream_channel=False)
